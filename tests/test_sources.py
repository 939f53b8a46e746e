"""Config reading with an id filter, and stream source paths for tables."""

import contextlib
import io
import os
from clicklab.streaming.common import stream_path


def test_stream_path_matches_exactly_one_name():
    assert stream_path("/data/ad_examples.parquet") == "/data/ad_examples.parque[t]"
    assert stream_path("/data/landing/") == "/data/landin[g]"
