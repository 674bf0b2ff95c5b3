"""Token alignment against a direct computation from both tokenizers, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest

from dockweather.llm.token_alignment import AlignedWords, align_tokens


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def direct(texts, paths):
    """Encode whole texts and compare every token of one tokenizer with every one of the other."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    table = AlignedWords(*paths)
    assert decoders.ByteLevel().decode([a.id_to_token(i) for i in a.encode(" né 日", add_special_tokens=False).ids]) == " né 日"
    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        sides = []
        for ids, known in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, table.a_bytes), (b.encode(text or ""), table.b_bytes)):
            spans, at = [], 0
            for i in ids:
                spans.append((i, at, at + len(known[i])))
                at += len(known[i])
            sides.append(spans if b"".join(known[i] for i in ids) == whole else None)
        if not text or None in sides:
            found.append(([], [], [], ""))
            continue
        one, two = sides
        links = [(i, j) for i, s, e in one for j, t, f in two if s < f and t < e]
        ends = sorted({e for _, _, e in one} & {f for _, _, f in two})
        groups = [
            ",".join(str(i) for i, _, e in one if start < e <= end) + "|" + ",".join(str(j) for j, _, f in two if start < f <= end)
            for start, end in zip([0, *ends], ends)
        ]
        found.append((one, two, links, ";".join(groups)))
    counts = Counter(pair for _, _, links, _ in found for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (
            len(one), len(two), groups.count("|") if groups else 0, len(links), sum(counts[p] == best[p[0]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for one, two, links, groups in found
    ]


def test_equals_direct_computation(spark, paths):
    random.seed(4)
    parts = ["the", "The", "don't", "naïve", "日本語", "x1234", "\n", "\t", " ", "  ", "\u00a0", "\u3000", "\u200b", "é", "🙂", "--", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "ﬁ", "\x00", "\x1f", "\u2028", "\u2003", "\x85", "½", "ß", "Ωmega", "'s", "...", "नमस्ते"]
    texts = ["".join(random.choice(parts) + random.choice(["", " ", " ", "\n"]) for _ in range(random.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "  ", "\n", "a", "a ", " a", "a▁b", "▁", "same text", "same text", "word " * 3000, "x" * 5000]
    frame = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, block int")
    want = direct(texts[:-2], paths)
    for block_bytes in (1 << 20, 500):
        got = align_tokens(frame.filter(f"doc_id < {len(want)}").repartition(3), *paths, partitions=7, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [tuple(row)[1:] for row in got] == want
    assert align_tokens(frame, *paths).filter("n_a > 0").count() == sum(row[0] > 0 for row in want) + 2
    assert align_tokens(frame.limit(0), *paths).collect() == []
