"""Token files: an exact round trip, and keyed access against the library's own ids."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa

from tesoro.llm import tokenfiles as t

END = 2


def model(name=t.TOKENIZER):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_index_gives_every_key_a_slot_of_its_own():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 1000, 20000):
        keys = np.unique(rng.integers(-(1 << 62), 1 << 62, n))
        shift, slot = t.build_index(keys)
        assert sorted(slot.tolist()) == list(range(len(keys)))


def test_files_hold_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    words = ["Tree", "don't", "é́", "<|endoftext|>", " ", "a b", "12.5%", "ΑΣ", "\x1c", "日本語", "''s", "naïve\tx", "Étude!?", "À.É,", "İß"]
    rows = [(k * 7 - 90, "".join(rng.choice(words) + rng.choice([" ", "\n", "  ", ""]) for _ in range(rng.choice([0, 3, 80]))), 0)
            for k in range(200)]
    rows += [(None, "no key", 0), (5, None, 0), (5000, "twice", 0), (5000, "twice", 0), (9999, "long " * 40000, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int")
    for name in (t.TOKENIZER, "byte_bpe_50k.json"):
        library = Tokenizer.from_str(model(name))
        folder = tempfile.mkdtemp(prefix="tokens-")
        manifest = t.write_tokens(frame, folder, model(name))
        got = sorted((tuple(r) for r in t.read_documents(manifest).collect()), key=lambda r: r[1])
        start, want = 0, []
        for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, END], "<u4")
            want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert [g[0] for g in got] == [w[0] for w in want] and {g[1:] for g in got} == {w[1:] for w in want}
    shard = next(s for r in manifest.collect() if (s := t.Shard(r["path"])).find(np.array([5000]))[1][0])
    row, count = (int(x[0]) for x in shard.find(np.array([5000])))
    assert count == 2 and shard.ids(row).tolist() == [*library.encode("twice", add_special_tokens=False).ids, END]
    assert shard.find(np.array([123456789]))[1][0] == 0
    assert t.read_documents(t.write_tokens(frame.limit(0), folder, model())).count() == 0


def test_an_encoder_remembers_common_words_and_few_rare_ones():
    encoder = t.Encoder(model())
    whole = {}
    for first in range(0, 450_000, 150_000):
        rare = ["".join(chr(97 + k // 26**i % 26) for i in range(4)) for k in range(first, first + 150_000)]
        whole[first], _ = encoder.encode(pa.array(["often " + " ".join(rare), ""]))
    assert "often" in encoder and len(encoder) < 400_000
    encoder.clear()
    assert encoder.encode(pa.array(["often " + " ".join(rare)])) == [whole[first]]


def test_files_can_keep_the_order_of_their_source(spark):
    folder = tempfile.mkdtemp(prefix="tokens-")
    spark.range(100).selectExpr("999 - id as doc_id", "concat('w', id) as text", "1 as position").repartition(3).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    got = t.write_in_file_order(docs, f"{folder}/ids", model()).orderBy("start").collect()
    order = [r["doc_id"] for r in t.file_positions(docs, "at").orderBy("at").collect()]
    assert [r["position"] for r in got] == list(range(100)) and [r["doc_id"] for r in got] == order


def test_file_order_goes_by_number_and_column_names_are_free(spark):
    """Files beyond number 99,999 have longer names; columns may be called what the operator needs itself."""
    import shutil

    folder = tempfile.mkdtemp(prefix="tokens-")
    os.makedirs(f"{folder}/docs")
    for number, first in ((99998, 0), (99999, 10), (100000, 20)):
        spark.range(first, first + 10).selectExpr("id as doc_id", "concat('w', id) as text", "id as _file", "id as _row", "id as file",
                                                  "id as row", "id as n", "id as before").coalesce(1).write.parquet(f"{folder}/{number}")
        part = next(f for f in os.listdir(f"{folder}/{number}") if f.startswith("part-"))
        shutil.copy(f"{folder}/{number}/{part}", f"{folder}/docs/part-{number:05d}-x.parquet")
    got = t.write_in_file_order(spark.read.parquet(f"{folder}/docs"), f"{folder}/ids", model()).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == list(range(30))
