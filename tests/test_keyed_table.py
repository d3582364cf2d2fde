"""Keyed tables: merging, growth, repeated batches and stops."""

from __future__ import annotations

import os
import random

import pytest
from khabar.sinks.notes import read_note, write_note


def test_notes_are_replaced(spark, scratch):
    path = scratch + "/folder/note.json"
    assert read_note(spark, path) is None
    for content in ({"a": "é"}, {"b": [1, None]}):
        write_note(spark, path, content)
        assert read_note(spark, path) == content
    assert os.listdir(scratch + "/folder") == ["note.json"]
