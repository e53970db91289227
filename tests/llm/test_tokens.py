"""Token operators against the tokenizer libraries."""

import os
import uuid

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import byte_bpe, packing, range_coder, token_files, token_ids
from tidewater.llm.pieces import PieceIds
from tidewater.session import configure

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [x.ids + [end] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_byte_bpe_equals_the_library_and_decodes(docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks(path))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert list(row["ids"]) == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_long_texts_reach_workers_in_small_batches(spark):
    texts = configure(spark).range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 10_000).alias("text"))  # 20 MB

    def sizes(batches):
        yield from (pa.record_batch({"size": pa.array([batch.nbytes])}) for batch in batches)

    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000


def test_only_new_pieces_are_examined_by_the_encoder(monkeypatch):
    texts = ["w" * 7 + " known words" * 5000, "known words" + " known" * 5000 + " Straße'x \u00c3 new"]
    seen, letters = [], token_ids._letters
    encoder = token_ids.LibraryEncoder(vocabulary("byte_bpe_50k.json"))
    monkeypatch.setattr(token_ids, "_letters", lambda data: seen.append(len(data)) or letters(data))
    cache, found = PieceIds(encoder), []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        pieces, _ = token_ids.piece_spans(data, np.array([0, len(data)]))
        seen.clear()
        found.append(cache.encode(data, pieces[:-1], pieces[1:])[0].tolist() + [0])
        assert len(seen) == 1 and seen[0] < 100
    assert found == library_ids("byte_bpe_50k.json", texts, 0)


@pytest.mark.parametrize("ids", [np.zeros(1), np.full(5000, 65535), np.arange(2048), np.arange(9000) % 7,
                                 np.random.default_rng(0).integers(0, 65536, 6001)])
def test_range_coder_round_trip(ids):
    ids = ids.astype(np.uint16)
    words, used, slots = range_coder.encode_blocks(ids)
    assert (range_coder.decode_blocks(words, used, slots, len(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, tmp_path):
    path = f"file://{tmp_path}/{uuid.uuid4().hex}"
    name = "byte_bpe_50k.json"
    token_files.write_token_files(docs, path, vocabulary(name))
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    given = docs.collect()
    expected = sorted(zip([r["doc_id"] for r in given], library_ids(name, [r["text"] for r in given], 0)), key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r["doc_id"] for r in rows] == [x[0] for x in expected]
    assert sorted(map(tuple, (np.frombuffer(r["ids"], "<u4").tolist() for r in rows))) == sorted(tuple(x[1]) for x in expected)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]


def test_ids_read_from_token_files_are_not_shuffled(spark, docs, tmp_path):
    path = f"file://{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, vocabulary("byte_bpe_50k.json"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_files.read_token_files(spark, path)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_packing_fills_every_window_once_and_in_proportion(docs):
    name = "word_bpe_49k.json"
    rows = sorted(packing.pack(docs, vocabulary(name), end_id=2, window=256, piece=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place = [r["sequence_id"] * 256 + r["offset"] for r in rows]
    assert place == [0, *np.cumsum([r["length"] for r in rows])[:-1]]
    given = [r for r in docs.collect() if r["doc_id"] not in (3, None)]
    expected = dict(zip([r["doc_id"] for r in given], library_ids(name, [r["text"] for r in given], 2)))
    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert {k: v for k, v in found.items() if k in expected} == expected
    half, whole = {}, {}
    for r in rows:
        whole[r["source"]] = whole.get(r["source"], 0) + r["length"]
        if r["sequence_id"] < rows[-1]["sequence_id"] // 2:
            half[r["source"]] = half.get(r["source"], 0) + r["length"]
    for source, tokens in whole.items():
        assert abs(half[source] - tokens * sum(half.values()) / sum(whole.values())) <= 3 * 64 + 256
