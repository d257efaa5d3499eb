"""The jobs and the pipeline over small tables of made-up documents, written as a data folder."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from supportlake.llm import jobs

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ale", "ore", "uni")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up texts; "zonk" marks toxic ones and runs of signs poor ones.
    draw, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(draw.choices(WORDS, k=60)) + ("", " zonk zonk", " %%% ### %%%")[i % 3] for i in range(240)]
    texts += [texts[0], texts[3].replace(" ", "  "), texts[6] + " bale", "", None, " ".join(draw.choices(WORDS, k=9000))]
    rows = [(i, t, ("en", "de", None)[i % 7 % 3], f"web{i % 5}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 == 1), int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path, dict(enumerate(texts))


def test_shards_state_their_law(spark, folder):
    path, texts = folder
    slots = defaultdict(list)
    for r in jobs.document_shards(spark, path).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None) and 0 <= r.shard < 40
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)


def test_passages_are_cut_from_later_documents(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in jobs.repeated_passages(spark, path).collect()}
    assert rows.keys() == texts.keys()
    assert (rows[240].n_removed, rows[240].n_spans, rows[240].kept_sha256) == (len(texts[0]), 1, hashlib.sha256(b"").hexdigest())
    assert rows[0].n_removed == 0 and rows[0].kept_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()
    assert rows[242].n_bytes - rows[242].n_removed <= len(" bale")


def test_scores_hold_a_fifth_out(spark, folder):
    path, texts = folder
    rows = jobs.text_scores(spark, path).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}


def test_pieces_hold_the_ids_of_their_documents(spark, folder):
    path, texts = folder
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    rows, places = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, path).collect():
        rows[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert rows.keys() == texts.keys()
    for i, pieces in rows.items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        want = [(n, at, len(ids[at:at + 4096]), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[at:at + 4096])))
                for n, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == want
    for held in places.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 4096


def test_pipeline_keeps_one_good_document_of_each_group(spark, folder):
    path, texts = folder
    docs = jobs.documents(spark, path)
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, path).cache()
        assert docs.columns == columns, name
    good = {i for i in range(240) if i % 3 == 0}
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept & good) >= 0.97 * len(good) and not kept & (set(range(240)) - good) and not kept >= {0, 240} and not kept >= {3, 241}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, path).collect()}
    assert packed and packed <= kept
