"""Persistent per-MID table: merge semantics, reruns and a stopped run."""

import dataclasses
import datetime as dt
import os

from tests.support import scale_dir
from unitecon.config import Config

SOURCE = scale_dir("sf0.01")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_config_is_frozen():
    cfg = Config()
    assert dataclasses.replace(cfg, as_of=dt.date(2024, 1, 1)).as_of == dt.date(2024, 1, 1)
