"""Extract the main text of web pages with wrappers induced per host.

Pages of one host share a template. Their element trees are aligned pairwise by simple tree matching:
nodes whose text is the same in aligned pages belong to the template, nodes whose text varies are
slots. The host's wrapper is the element that holds most of the varying text, without the constant
nodes, and the varying text around it where no element marks the article. Ids and classes that name single pages are no part of the template. Elements that are never part of an article, such as menus and forms, are left out
everywhere.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.graph import saved

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                   r"""|<[/a-zA-Z!?][^>]*+(?:>|\Z)""", re.DOTALL)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
CONTAINER = frozenset("html body main article section div center table tbody tr td".split())
# Elements that hold no article text, by tag or by a word in their class, id or role.
NOT_ARTICLE = frozenset("nav header footer aside form menu button select dialog head".split())
NOT_ARTICLE_WORD = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|header|cookies?|"
    r"consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|search|login)"
    r"(?:$|[\s_-])", re.IGNORECASE)
# Tags that end an open element of the same group when they begin.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
GROUP = 200
# Names and paths on fewer than one in so many pages are no part of a template.
USUAL = 50
# Share of the text that a container needs to be the content's only home.
MOST = 0.8
# A node is constant when so many alignments saw it and this share of them found the same text.
LEAST_ALIGNED, CONSTANT = 5, 0.9


def text_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Path of block elements, text and number of characters in links of each text block in page order.

    Text inside elements that are never part of an article is left out. A paragraph ends where the next
    block element begins, whether it was closed or not.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, label, whether its text is left out
    parts: list[str] = []
    at = links = 0

    def block() -> tuple[tuple[str, ...], str, int] | None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        return (tuple(label for _, label, _ in stack if label), text, links) if text else None

    size = len(html)
    while at < size:
        found = TOKEN.search(html, at)
        hidden = bool(stack) and stack[-1][2]
        piece = html[at: found.start() if found else size]
        if piece and not hidden:
            parts.append(piece)
            if any(tag == "a" for tag, _, _ in stack):
                links += len(piece)
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCK and (done := block()):
            yield done
            links = 0
        if tag == "br":
            parts.append(" ")
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINER and tag not in BLOCK:
                    break
            continue
        if tag in VOID or found[3].endswith("/") and tag not in BLOCK:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        if tag in BLOCK:
            ending = ENDS.get(tag, "").split()
            while stack and (stack[-1][0] == "p" or stack[-1][0] in ending or stack[-1][0] not in BLOCK):
                stack.pop()
        names = " ".join(filter(None, (a or b or c for a, b, c in CLASSES.findall(found[3])))) if found[3] else ""
        label = f"{tag}.{names.split()[0]}" if names else tag
        out = bool(stack) and stack[-1][2] or tag in NOT_ARTICLE and not (
            tag == "header" and any(open_[0] == "article" for open_ in stack)) or bool(
            names and tag not in ("html", "body", "article", "main") and NOT_ARTICLE_WORD.search(names))
        stack.append((tag, label if tag in BLOCK else "", out))
    if done := block():
        yield done


def page_tree(blocks: Iterable[tuple[tuple[str, ...], str, int]]) -> dict:
    """Text hash and length outside links of each path, in page order; repeated elements count as one."""
    tree: dict = {}
    for path, text, links in blocks:
        known, length = tree.get(path, (0, 0))
        tree[path] = (zlib.crc32(text.encode(), known), length + max(0, len(text) - links))
    return tree


def _nested(tree: dict) -> dict:
    root: dict = {}
    for path in tree:
        node = root
        for label in path:
            node = node.setdefault(label, {})
    return root


def simple_tree_matching(one: dict, other: dict) -> tuple[int, list[tuple[str, ...]]]:
    """Largest number of nodes that two ordered trees match top-down, and the matched paths."""
    a, b = list(one), list(other)
    rows = [[(0, None)] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, label in enumerate(a):
        for k, against in enumerate(b):
            best = max((rows[i][k + 1][0], (i, k + 1, None)), (rows[i + 1][k][0], (i + 1, k, None)), key=lambda x: x[0])
            if label == against:
                size, below = simple_tree_matching(one[label], other[label])
                if rows[i][k][0] + size + 1 > best[0]:
                    best = (rows[i][k][0] + size + 1, (i, k, (label, below)))
            rows[i + 1][k + 1] = best
    paths, at = [], (len(a), len(b))
    while (step := rows[at[0]][at[1]][1]) is not None:
        if step[2]:
            label, below = step[2]
            paths += [(label,), *((label, *path) for path in below)]
        at = step[:2]
    return rows[-1][-1][0], paths


def _labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of each host have each element name."""
    for batch in batches:
        counts = Counter((host, label) for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                         for label in {x for path, _, _ in text_blocks(html or "") for x in path if "." in x})
        yield pa.record_batch([pa.array([h for h, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.string()),
                               pa.array(counts.values(), pa.int64())], names=["host", "label", "pages"])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [page_tree(text_blocks(html or "")) for html in batch.column(1).to_pylist()]
        columns = ([["\t".join(p) for p in t] for t in trees], [[x[0] for x in t.values()] for t in trees],
                   [[x[1] for x in t.values()] for t in trees])
        yield pa.record_batch([batch.column(0), pa.array([zlib.crc32(repr(t).encode()) for t in trees], pa.int64()),
                               *(pa.array(x, pa.list_(kind)) for x, kind in
                                 zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True))],
                              names=["host", "page_hash", "paths", "hashes", "lengths"])


def _aligned(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare each page of a group with the next; per path, how often it was aligned and was equal.

    Text on paths that few pages have counts as ``loose`` text of the nearest element that more pages have.
    """
    pages = []
    for row in rows.sort_values("page_hash")[["paths", "hashes", "lengths"]].itertuples(index=False):
        page: dict = {}
        for p, h, n in zip(*row, strict=True):
            known, length = page.get(path := tuple(p.split("\t")) if p else (), (0, 0))
            page[path] = (hash((known, h)), length + n)
        pages.append(page)
    seen = Counter(x for page in pages for x in {path[:i] for path in page for i in range(len(path) + 1)})
    counts: dict = defaultdict(lambda: [0, 0, 0, 0])
    for page in pages:
        for path, (_, length) in page.items():
            home = path
            while USUAL * seen[home] < len(pages):
                home = home[:-1]
            counts[home][0 if home == path else 1] += length
    for page, after in zip(pages, pages[1:], strict=False):
        equal = {path for path, text in page.items() if after.get(path) == text}
        if 2 * sum(page[path][1] for path in equal) > sum(n for _, n in page.values()):
            continue  # copies of one page say nothing about its template
        for path in simple_tree_matching(_nested(page), _nested(after))[1]:
            if path in page and path in after and USUAL * seen[path] >= len(pages):
                counts[path][2] += 1
                counts[path][3] += path in equal
    return pd.DataFrame([(rows.host.iloc[0], "\t".join(p), *c) for p, c in counts.items()],
                        columns=["host", "path", "length", "loose", "aligned", "equal"])


def content_root(lengths: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """The only article element, or else the innermost container that holds most of the varying text."""
    articles = {path[: i + 1] for path in lengths for i in [next(
        (i for i, label in enumerate(path) if label.split(".")[0] in ("article", "main")), None)] if i is not None}
    if len(articles) == 1:
        return articles.pop()
    root: tuple[str, ...] = ()
    while not (root and root[-1].split(".")[0] in ("article", "main")):
        below: dict = defaultdict(float)
        for path, length in lengths.items():
            if path[: len(root)] == root:
                below[path[: len(root) + 1]] += length
        best = max(below, key=below.__getitem__, default=root)
        if best == root or best[-1].split(".")[0] not in CONTAINER or below[best] < MOST * sum(below.values()):
            break
        root = best
    return root


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots, constants = [], []
        for paths in batch.column(1).to_pylist():
            varying = {tuple(p["path"].split("\t")) if p["path"] else (): p["loose"] + (0 if p["constant"] else p["length"])
                       for p in paths if p["loose"] or not p["constant"]}
            roots.append("\t".join(content_root(varying)))
            constants.append([p["path"] for p in paths if p["constant"]])
        yield pa.record_batch([batch.column(0), pa.array(roots, pa.string()), pa.array(constants, pa.list_(pa.string()))],
                              names=["host", "root", "constant"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, root, constant, names`` from ``host, html``: content element, constant paths and element names.

    All pages of a host take part, in groups of about ``GROUP`` whose votes are added up, so a host with
    most pages is spread over tasks. An id or class that only one page has, or fewer than one in ``USUAL``,
    is left out of the paths. This bounds a wrapper by the size of its pages.
    """
    sizes = pages.groupBy("host").agg(F.count("*").alias("total"))
    labels = pages.select("host", "html").mapInArrow(_labels, "host string, label string, pages long").groupBy(
        "host", "label").agg(F.sum("pages").alias("pages"))
    names = labels.join(sizes, "host").where(f"{USUAL} * pages >= total and (pages > 1 or total = 1)").groupBy(
        "host").agg(F.collect_list("label").alias("names"))
    hosts = saved(sizes.join(names, "host", "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>"))))
    trees = pages.select("host", "html").mapInArrow(
        _trees, "host string, page_hash long, paths array<string>, hashes array<long>, lengths array<long>")
    # One key for host and part: with two, Spark would keep the join's partitioning by host and not spread the parts.
    part = F.concat_ws(" ", F.pmod("page_hash", F.ceil(F.col("total") / GROUP)), "host")
    steady = F.transform("paths", lambda path: F.array_join(F.transform(F.split(path, "\t"), lambda x: F.when(
        F.array_contains("names", x), x).otherwise(F.substring_index(x, ".", 1))), "\t"))
    votes = trees.join(hosts, "host").select("host", "page_hash", steady.alias("paths"), "hashes", "lengths", part.alias(
        "part")).groupBy("part").applyInPandas(
        _aligned, "host string, path string, length long, loose long, aligned long, equal long")
    nodes = votes.groupBy("host", "path").agg(*(F.sum(c).alias(c) for c in ("length", "loose", "aligned", "equal")))
    constant = (F.col("aligned") >= LEAST_ALIGNED) & (F.col("equal") >= CONSTANT * F.col("aligned"))
    return nodes.groupBy("host").agg(F.collect_list(F.struct(
        "path", "length", "loose", constant.alias("constant"))).alias("paths")).mapInArrow(
        _wrappers, "host string, root string, constant array<string>").join(hosts.select("host", "names"), "host")


def main_text(html: str, root: tuple[str, ...] = (), constant: frozenset[tuple[str, ...]] = frozenset(),
              names: frozenset[str] = frozenset()) -> str:
    """Text blocks of a page's article, one per line; a page without the element ``root`` uses its own.

    An ``article`` or ``main`` element holds the whole article. Around any other root, the headline and all
    blocks that are not mostly links belong to it too.
    """
    blocks = [(tuple(x if x in names else x.split(".")[0] for x in path), text, links)
              for path, text, links in text_blocks(html)]
    if not any(path[: len(root)] == root for path, _, _ in blocks):
        root = content_root({path: n for path, (_, n) in page_tree(blocks).items()})
    whole = bool(root) and root[-1].split(".")[0] in ("article", "main")
    return "\n".join(text for path, text, links in blocks if path not in constant and (
        path[: len(root)] == root or not whole and (2 * links <= len(text) or any(x.split(".")[0] == "h1" for x in path))))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "", tuple(root.split("\t")) if root else (),
                           frozenset(tuple(p.split("\t")) if p else () for p in constant or ()), frozenset(names or ()))
                 for html, root, constant, names in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: text blocks in page order, joined by line breaks.

    Character references are decoded and white space inside a block becomes one space. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out. Returns one row
    per input row: the id and URL columns and ``text``, which is empty for null and empty pages. Pages with
    a null or malformed URL share one nameless host. Repeated rows are extracted like any other; other
    columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.lower(F.coalesce(F.try_parse_url(F.col(url_col), F.lit("HOST")), F.lit(""))).alias("host"))
    wrappers = induce_wrappers(rows)
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return rows.join(wrappers, "host", "left").select("id", "url", "html", "root", "constant", "names").mapInArrow(
        _extract, f"id {kinds[0]}, url {kinds[1]}, text string").withColumnsRenamed({"id": id_col, "url": url_col})
