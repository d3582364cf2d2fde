"""Token files: the ids read back against the tokenizer's own."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa

from khabar.llm import token_files
from khabar.llm.token_files import Encoder, read_manifest, read_token_files, write_token_files
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = [None, "", " ", "  two  spaces ", "don't  stop 's", "a\n b\t c  d  e", "x <|endoftext|> y", " lead", "trail ",
       "été 東京 🙂 12 34.5", "a" * 5000, "tab\t x", "\x1c a \x85 b", "one", "end\n", "​ z ﻿"]


def own_ids(texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(TOKENIZER).encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(spark):
    texts = ODD[1:] + [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    encode = Encoder(open(TOKENIZER, encoding="utf-8").read(), 2)
    for some in (texts, texts[-50:], texts[:3]):
        coded, lengths = encode(pa.array(some), 0)
        assert [x.tolist() for x in np.split(coded, np.cumsum(lengths)[:-1])] == [[*x, 0] for x in own_ids(some)]


def test_pieces_in_use_are_not_looked_up_again_when_room_runs_out(monkeypatch):
    monkeypatch.setattr(token_files, "PIECES_KEPT", 4)
    encode = Encoder(open(TOKENIZER, encoding="utf-8").read(), 2)
    looked_up, learn = [], encode._learn
    monkeypatch.setattr(encode, "_learn", lambda new, odd: (looked_up.append(new), learn(new, odd)))
    texts = ["one two three four five six", "seven eight", "nine two three"]
    for text in texts:
        assert encode(pa.array([text]), 0)[0].tolist() == [*own_ids([text])[0], 0]
    assert looked_up[2] == ["nine"]


def test_round_trip(spark, scratch):
    rows = [(3 * i - 7, x, "clash") for i, x in enumerate(ODD * 3)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5), scratch + "/t", TOKENIZER)
    start, expected = 0, []
    for (key, *_), ids in zip(rows, own_ids([x for _, x, _ in rows]), strict=True):
        ids = np.array([*ids, 0], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, scratch + "/t").collect())) == expected


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch + "/t", TOKENIZER)
    assert read_manifest(spark, scratch + "/t").count() == 0
    assert read_token_files(spark, scratch + "/t").count() == 0


def test_rows_without_key_and_repeated_keys(spark, scratch):
    rows = [(None, "a b")] * 40 + [(5, "c")] * 40 + [(7, "d"), (-3, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), scratch + "/t", TOKENIZER)
    found = sorted(read_token_files(spark, scratch + "/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None] * 40 + [-3] + [5] * 40 + [7]
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
