"""Periodic runs, byte-pair codes and target samples against brute-force versions, on rows built here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from offerlake.llm import pair_encoding, periodic_runs, target_sampling

SCHEMA = "doc_id long, text string, source string, ids array<int>, position long, score long"


def rows_of(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, None, [1], 5, None) for i, text in texts], SCHEMA).repartition(3)


# ---------------------------------------------------------------- runs


def all_runs(words, least=24, periods=3):
    found = []
    for q in range(1, len(words) // periods + 1):
        at = 0
        while at + q < len(words):
            begin = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            run = words[begin : at + q]
            shorter = any(run[r:] == run[: len(run) - r] for r in range(1, q))
            if at > begin and len(run) >= max(least, periods * q) and not shorter:
                found.append((begin, len(run), q))
            at += at == begin
    return sorted(found, key=lambda run: (run[0], run[2]))


def noisy_repeats(seed):
    draw = random.Random(seed)
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(0, 90))]
    for _ in range(draw.randint(0, 3)):
        if len(words) > 5:
            begin = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - begin) // 3))
            for at in range(begin, draw.randint(begin, len(words))):
                words[at] = words[begin + (at - begin) % period]
    return words


def test_runs_equal_brute_force():
    for seed in range(600):
        words = noisy_repeats(seed)
        found = periodic_runs.text_runs([b"%d" % word for word in words])
        assert sorted(map(tuple, found.tolist()), key=lambda run: (run[0], run[2])) == all_runs(words)
        if words:
            # Smaller runs, without the search for stretches that may hold one.
            assert {*map(tuple, periodic_runs.runs_of(words, 4, 2).tolist())} == {*all_runs(words, 4, 2)}


def test_collapsed_texts(spark):
    phrase = "one two three four five six seven eight nine"
    texts = {
        1: f"Start here {' '.join([phrase] * 4)} end",
        2: "\n".join(["la la LA la"] * 9),
        3: None,
        4: "",
        5: " \n\t ",
        6: "no repeats at all",
        7: " ".join(["a b"] * 14 + ["c d e"] * 9 + ["a b"] * 14),
        8: " ".join(str(k % 7000) for k in range(21_500)),
    }
    rows = {r.doc_id: r for r in periodic_runs.find_runs(rows_of(spark, [*texts.items(), (None, texts[1]), (7, texts[7])])).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 21_500, 7000)] if i == 8 else all_runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)
    assert len(rows) == len(texts) + 1 and rows[None].runs == rows[1].runs and len(rows[7].runs) == 3

    short = {r.doc_id: r for r in periodic_runs.summarize_runs(periodic_runs.find_runs(rows_of(spark, texts.items()))).collect()}
    assert (short[1].n_runs, short[1].start, short[1].length, short[1].period, short[1].exponent_milli) == (1, 2, 36, 9, 4000)
    assert (short[7].n_runs, short[7].start, short[7].period, short[7].exponent_milli) == (3, 0, 2, 14000)
    assert short[7].runs_sha256 == hashlib.sha256(b"0,28,2\n28,27,3\n55,28,2\n").hexdigest()
    assert short[3].period is None and short[3].runs_sha256 == short[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_runs(rows_of(spark, texts.items()).limit(0)).count() == 0


# ---------------------------------------------------------------- byte-pair codes


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_codes_equal_the_library(spark, tokenizer_path):
    library, encoder = Tokenizer.from_file(tokenizer_path), pair_encoding.read_encoder(tokenizer_path)
    draw = random.Random(5)
    parts = [*"aAbB'sStTlL139 .,!?\t\n\x1c\x85\xa0 ΣςéÉ日本語😀İß̸<|>", "<|endoftext|>", "<|startoftext|>", "'ll", "the", "ing", "ẛ̣", "가"]
    texts = [None, "", " \n", "It's 2023: ÉTÉ <|endoftext|>!", "<|ENDOFTEXT|>", "xyzzy" * 3000, "word " * 20_000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(3000)]
    docs = rows_of(spark, [*enumerate(texts), (None, "the same text"), (None, "the same text")])
    rows = pair_encoding.decode_texts(pair_encoding.encode_texts(docs, encoder), encoder).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = library.encode("the same text" if row.doc_id is None else texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.doc_id])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert pair_encoding.encode_texts(docs.limit(0), encoder).count() == 0


def test_texts_are_cut_where_no_token_reaches(tokenizer_path):
    encoder = pair_encoding.read_encoder(tokenizer_path)
    letters = "abcdefghijklmnopqrstuvwxyz"
    apart = [a + b for a in letters for b in letters if (a, b) not in encoder.neighbours]
    assert apart
    for pair in apart:
        tokens = [encoder.tokens[i] for i in encoder.encode(f"the{pair}ing".encode())]
        assert "".join(tokens) == f"the{pair}ing</w>" and not any(pair in token for token in tokens)


# ---------------------------------------------------------------- target samples


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda found: found[0].lower(), (text or "").encode()))
    return [b" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)], len(words)


def drawn(docs, target, percent):
    bucket = lambda feature: zlib.crc32(feature) % 10_000
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(map(bucket, features(text)[0]))
    for text in target:
        wanted.update(map(bucket, features(text)[0]))
    more = lambda b: (wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))
    rows, long_enough = {}, []
    for i, text in docs:
        found, words = features(text)
        weight = sum(math.floor(1000 * math.log(more(bucket(f)))) for f in found)
        noise = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        rows[i] = (len(found), weight, score, None)
        if words >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        rows[i] = (*rows[i][:3], rank)
    return rows


def test_sample_equals_brute_force(spark, monkeypatch):
    # Small blocks, so that rows move between several of them.
    monkeypatch.setattr(target_sampling, "BLOCK_BITS", 4)
    draw = random.Random(8)
    words = "alpha Beta gamma délta 42 omega, x-ray the of and".split()
    docs = [(k * 7919 - 400_000, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for k in range(150)]
    docs += [(9, None), (10, ""), (11, "?!"), (2**62, "the of and " * 9), (-(2**62) - 5, "the of and " * 9)]
    target = ["alpha gamma alpha gamma", None, "Omega x ray"]
    rows = target_sampling.resample(rows_of(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), percent=40).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == drawn(docs, target, 40) and len(rows) == len(docs)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "A few words, then: many more-or-less long ones... " * 7 + " " * 40 + "end"
    for size in (1, 9, 50, 1000):
        monkeypatch.setattr(target_sampling, "BLOCK_BYTES", size)
        found = [b for block in target_sampling.feature_buckets(text.encode()) for b in block.tolist()]
        assert sorted(found) == sorted(zlib.crc32(f) % 10_000 for f in features(text)[0])


def test_sample_of_odd_tables(spark):
    target = spark.createDataFrame([], "text string")
    long_text = "a few words " * 9
    docs = rows_of(spark, [(1, long_text), (1, long_text), (None, long_text), (2, "short")])
    rows = target_sampling.resample(docs, target, percent=100).collect()
    assert sorted(((r.doc_id or 0), r.rank or 0) for r in rows) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert target_sampling.resample(docs.limit(0), target).count() == 0
