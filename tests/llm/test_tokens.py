"""The range coder and token files: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickenrich.llm import range_coder
from clickenrich.llm.token_files import read_tokens, write_tokens


def test_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2047, 2048, 2049, 5000):
        for ids in (rng.integers(0, 65536, n), np.full(n, 65535), rng.zipf(1.3, n) % 50257):
            coded = range_coder.encode(ids)
            assert (range_coder.decode(coded) == ids).all()
    damaged = bytearray(coded)
    damaged[len(damaged) // 2] ^= 1  # corrupted on purpose
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(damaged))


def test_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "a b", "two  spaces ", "x \xa0 \xa0y", "<|endoftext|> in a text", "!", "日本 é\n\n b", "w " * 9000]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    write_tokens(docs, file, f"{scratch_dir}/tokens")
    start = 0
    for row, text in zip(read_tokens(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect(), reversed(texts),
                         strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
