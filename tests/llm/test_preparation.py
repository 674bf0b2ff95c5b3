"""Archives, shards, packing, scores and benchmark search, on texts made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockweather.llm import decontamination, quality, sharding, toxicity, warc
from dockweather.llm.decontamination import BenchmarkIndex, Item
from dockweather.llm.packing import Example, Limits, Packer, WordTokenizer, pack_documents

SCHEMA = "doc_id long, text string, score double, shard int"


def test_warc_round_trip_in_small_splits(spark, scratch):
    random.seed(1)
    large = "".join(random.choice("ab\r\n é\u0000") for _ in range(5000))
    pages = [(0, "http://a/\r\nb", large), (1, None, large), (2, "u", None), (3, "u", ""), (4, "u", "same"), (5, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_warc(df.repartition(2), scratch, "page_id", "url", F.col("html"))
    rows = {int(row["record_id"]): row for row in warc.read_warc(archives, split_bytes=37).collect()}
    assert len(rows) == 6
    assert (rows[1]["record_type"], rows[1]["refers_to"], rows[1]["payload"]) == ("revisit", "0", None)
    assert rows[1]["payload_bytes"] == rows[0]["payload_bytes"] == len(large.encode())
    for i, _, html in pages:
        if i != 1:
            assert bytes(rows[i]["payload"]) == (html or "").encode() and rows[i]["record_type"] == "response"
    assert warc.list_archives(spark, scratch).count() == archives.count()


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_gapless(spark, shards):
    random.seed(2)
    rows = [(i, random.choice(["a", "a", "a", None]), random.choice([0, 5, None]), random.randrange(1, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, length int, size long")
    total = sum(row[3] for row in rows)
    dimensions = {"source": sharding.alphabetical_position(F.col("source")), "length": F.col("length")}
    got = sharding.kd_shards(df, "doc_id", "size", dimensions, -(-total // shards)).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in got:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert set(sizes) == set(range(shards)) and len(got) == len(rows)
    assert max(sizes.values()) - min(sizes.values()) <= 200
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())


def test_packer_keeps_all_limits():
    random.seed(3)
    examples = [Example(i, np.arange(random.choice([1, 3, 40, 300]), dtype="<u4"), random.randrange(0, 30)) for i in range(400)]
    limits = Limits(tokens=128, segments=6, loss_tokens=90)
    packer = Packer(limits, 0, pool=32)
    pieces = [*packer.add(examples), *packer.finish()]
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
        documents[piece["id"]].append((piece["start"], piece["length"]))
    for held in sequences.values():
        assert sum(p["length"] for p in held) <= 128 and len(held) <= 6 and sum(p["loss_tokens"] for p in held) <= 90
        assert [p["offset"] for p in held] == np.cumsum([0] + [p["length"] for p in held[:-1]]).tolist()
    for example in examples:
        cuts = sorted(documents[example.id])
        assert [start for start, _ in cuts] == np.cumsum([0] + [n for _, n in cuts[:-1]]).tolist()
        assert sum(n for _, n in cuts) == example.total


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's we'LL 12,34!!", "<|endoftext|> İx ΑΣ ²³ ½ª\tñandú ẞß", "日本語 é x\x1cy", "", None, "Ünï " * 3000]
    df = spark.createDataFrame([(i, text, 0.0, 1) for i, text in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, WordTokenizer(path).encode([text or "" for text in texts])):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    for row in pack_documents(df, path, end_token=2).collect():
        ids = np.array(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2], "<u4")
        assert row["doc_tokens"] == len(ids)
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : row["start"] + row["length"]].tobytes())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: junk has marks after each word, toxic ones hold an invented insult."""
    random.seed(6)
    words = ["".join(random.choices("aeioulnrst", k=random.randrange(3, 9))) for _ in range(300)]
    documents, labels = [(-1, None, 0.0, 1), (-2, "", 0.0, 1)], []
    for i in range(600):
        text = random.choices(words, k=30)
        junk, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            text[7] = random.choice(["zugbump", "krotzwick", "fimpdock"])
        documents.append((i, " ".join(word + "$$" * junk for word in text), 0.0, 1))
        labels.append((i, int(not junk), int(toxic)))
    return spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    ("fit", "score", "label"),
    [(quality.quality_model, quality.quality_score, "quality"), (toxicity.toxicity_model, toxicity.toxicity_score, "toxic")],
)
def test_held_out_accuracy(labelled, fit, score, label):
    documents, labels = labelled
    model = fit(documents, labels, F.col("doc_id") % 5 != 1)
    scored = documents.withColumn("score", score(F.col("text"), model))
    assert scored.filter("doc_id < 0 AND score BETWEEN 0 AND 1").count() == 2
    held = scored.join(labels, "doc_id").filter("doc_id % 5 = 1").select("score", label).collect()
    assert sum((row["score"] > 0.5) == row[label] for row in held) >= 0.97 * len(held)


@pytest.mark.parametrize(
    ("fit", "score"), [(quality.quality_model, quality.quality_score), (toxicity.toxicity_model, toxicity.toxicity_score)]
)
@pytest.mark.parametrize("known", ["false", "quality = 1 AND toxic = 0"])
def test_scores_without_labels_of_both_kinds(labelled, fit, score, known):
    documents, labels = labelled
    model = fit(documents, labels.filter(known), F.lit(True))
    assert {row[0] for row in documents.select(score(F.col("text"), model)).collect()} == {0.5}
    assert documents.limit(0).select(score(F.col("text"), fit(documents, labels, F.lit(True)))).count() == 0


def test_long_runs_of_marks_are_no_spelled_words():
    blank = "Name: " + "_" * 100_000 + "."
    assert toxicity.strings_of(blank) == toxicity.strings_of(blank + " " + blank)
    assert "krotz" in toxicity.strings_of("see__ k_r_o_t_z")


def test_toxicity_sees_through_disguise(labelled, spark):
    model = toxicity.toxicity_model(*labelled, F.lit(True))
    texts = ["lose k.r.o.t.z.w.i.c.k now", "k r o t z w i c k", "a krotxzwick", "tale stone liner"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "n int, text string")
    scores = [row["s"] for row in df.select("n", toxicity.toxicity_score(F.col("text"), model).alias("s")).orderBy("n").collect()]
    assert min(scores[:3]) > 0.5 > scores[3]


def test_search_finds_all_items_above_the_threshold():
    random.seed(8)
    words = [f"t{n}" for n in range(60)]
    index = BenchmarkIndex([Item(i, random.choices(words, k=random.randrange(1, 25)), []) for i in range(300)])
    for _ in range(200):
        terms = random.sample(range(len(index.terms)), 15)
        scores = defaultdict(float)
        for term in terms:
            for place, weight in zip(*index.postings[term]):
                scores[place] += weight
        want = {place for place, score in scores.items() if score >= 0.45}
        assert {place for place, _ in index.search(terms, 0.45)} == want


def test_contaminated_documents(spark):
    random.seed(9)
    words = [f"word{n}" for n in range(3000)]
    items = [" ".join(random.choices(words, k=25)) + ". The answer is " + " ".join(random.choices(words, k=6)) + "." for _ in range(20)]
    clean = [" ".join(random.choices(words, k=400)) for _ in range(5)]
    texts = [*clean, None, "", clean[0] + " " + items[3].upper() + " | " + clean[1], items[7], items[7].split(".")[0]]
    documents = spark.createDataFrame([(i, text, 0.0, 1) for i, text in enumerate(texts)], SCHEMA)
    rows = [*enumerate(items), (3, items[3]), (50, None), (None, "x"), (51, "")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = decontamination.contaminated(documents, benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in got} == {(7, 3), (8, 7)}
    partly = spark.createDataFrame([(n, " ".join(items[n].split()[: 31 - n]), 0.0, 1) for n in range(20)], SCHEMA)
    for frame in (documents, partly):
        whole, split = (decontamination.contaminated(frame, benchmark, index_bytes=size).collect() for size in (1 << 24, 300))
        assert sorted(str([round(x, 9) for x in row]) for row in whole) == sorted(str([round(x, 9) for x in row]) for row in split)
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(documents.limit(0), benchmark).count() == 0
