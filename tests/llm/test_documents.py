"""Text operators against brute-force versions, on rows built here."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from offerlake.llm import benchmark_leaks, graph, mixing, near_texts, quality, repeated_lines, repeated_passages, token_counts

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
WORDS = "stone river Étude window Lamp copper field night paper orchard seven quiet harbour maple".split()


def prose(seed: int, count: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(40)) for i in rng.integers(len(WORDS), size=count))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 150), prose(2, 90)
    words = base.split()
    shared = "This line of the footer appears in many documents"
    return {
        1: base,
        2: base.upper().replace("É", "É"),
        3: " ".join([*words[:70], "changed", *words[71:]]),
        4: "\t\n ".join(words),
        5: passage + "\n" + shared,
        6: prose(3, 40) + "\n" + passage + " " + prose(4, 30) + "\n  " + shared.upper() + "  ",
        7: None,
        8: "",
        9: " \n\t ",
        10: "two words",
        11: "Two  words",
        12: prose(5, 30_000),
        13: "ab" * 700,
        14: shared + "\n" + prose(6, 20) + "\n" + shared,
        15: prose(7, 12) + "\n" + shared + "\n",
        16: "日本語 😀\n" + shared + "\r",
        17: " ".join([*words[:10], "x", *words[11:140]]),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 3}", None, None) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs, texts, none):
    sets = {i: shingles(text) for i, text in texts.items()}
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    rows = near_texts.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), found[i], found[i] == i) for i in sets}
    assert found[4] == 1 and found[7] == 7
    assert near_texts.near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_bands_find_pairs_at_the_limit(percent):
    count, rows = near_texts.band_layout(percent)
    assert count * rows <= 256 and (1 - (percent / 100) ** rows) ** count <= 1e-4


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", 4)
    words = prose(9, 200).split()
    rows = [(i, " ".join([*words[: 5 * i], f"edit{i}", *words[5 * i + 1 :]])) for i in range(30)]
    groups = near_texts.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in groups} == {0}


def test_groups_that_meet_only_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", 2)
    compared, between = [], near_texts._between_groups
    monkeypatch.setattr(near_texts, "_between_groups", lambda *args: compared.append(between(*args)) or compared[-1])
    words = prose(5, 500).split()
    # Each text is alike only to a few on either side of it.  The second chain begins 78 % like the end of the first.
    starts = [3 * i for i in range(40)] + [131 + 3 * i for i in range(20)]
    rows = [(i, " ".join(words[start : start + 120])) for i, start in enumerate(starts)]
    groups = near_texts.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: 0 if i < 40 else 40 for i in range(60)}
    assert compared[0].count() > 0


def test_repeated_passages(docs, texts, none, monkeypatch):
    length = 100
    data = {i: (text or "").encode() for i, text in texts.items()}
    times = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    expected = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if times[d[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
        expected[i] = (len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone]))
    for group in (5000, 1):
        monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", group)
        rows = repeated_passages.remove_repeated_passages(docs, length).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in rows} == expected
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_shared_lines(docs, texts, none):
    holders = defaultdict(set)
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    rows = repeated_lines.drop_shared_lines(docs, batches=5).collect()
    dropped = 0
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in lines if not (len(holders[key(line)]) >= 5 and max(holders[key(line)]) != row.doc_id)]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += row.n_dropped
    assert dropped == 5
    assert repeated_lines.drop_shared_lines(none).count() == 0


def test_benchmark_leaks(spark, docs, texts, none):
    passage = texts[5].split("\n")[0].split()
    items = [(1, " ".join(passage[5:45])), (2, " ".join([*passage[:30], "edited", *passage[31:80]])), (3, prose(77, 30)), (4, "two words"), (5, None), (1, " ".join(passage[5:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(5, 1, 5, 40), (6, 1, 45, 40), (5, 2, 0, 80), (6, 2, 40, 80)}
    assert {r.similarity for r in found if r.item_id == 1} == {1.0}
    assert benchmark_leaks.find_benchmark_leaks(none, benchmark).count() == 0
    assert benchmark_leaks.find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def window_similarity(words, item, first):
    """Weighted shingle similarity of an item and the window of as many words from one place on."""
    one, two = (Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (words[first : first + len(item)], item))
    return (one & two).total() / (one | two).total()


def test_benchmark_leaks_equal_brute_force(spark):
    """Items found whole, edited or cut off in long texts; two items share an id."""
    rng = np.random.default_rng(12)
    items = [(k // 2 if k < 4 else k, prose(200 + k, int(rng.integers(5, 60)))) for k in range(14)]
    rows = []
    for i in range(200):
        words = prose(300 + i, int(rng.integers(0, 60))).split()
        for _ in range(rng.integers(3)):
            item = items[rng.integers(len(items))][1].split()
            for _ in range(rng.integers(3)):
                item[rng.integers(len(item))] = "edited"
            at = int(rng.integers(len(words) + 1))
            words[at:at] = item[int(rng.integers(3)) :]
        rows.append((i, " ".join(words)))
    expected = {}
    for i, text in rows:
        words = lowered(text).split()
        for number, item in items:
            item = lowered(item).split()
            best = max((window_similarity(words, item, at) for at in range(max(0, len(words) - len(item)) + 1)), default=0) if len(words) >= len(item) else 0
            if best >= 0.8:
                expected[i, number] = max(best, expected.get((i, number), 0))
    assert len(expected) > 40 and {0, 1} <= {number for _, number in expected}
    docs, benchmark = (spark.createDataFrame(r, f"{c} long, text string") for r, c in ((rows, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.find_benchmark_leaks(docs, benchmark).collect()}
    # Windows cut off at a text's end may be found too; whole ones must be.
    assert {pair: found.get(pair) for pair in expected} == pytest.approx(expected)


def test_benchmark_item_without_its_first_or_last_word(spark):
    item, other = prose(21, 20).split(), prose(22, 30)
    rows = [(1, " ".join(item[1:]) + " " + other), (2, other + " " + " ".join(item[:-1])), (3, " ".join(item[1:])), (4, " ".join(item[5:]) + " " + other)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.first_word, r.similarity) for r in found} == {(1, 0, 15 / 17), (2, 30, 15 / 17), (3, 0, 15 / 17)}


def test_mix_keeps_every_document(docs, texts, none):
    rows = mixing.mix_sources(docs, block_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert mixing.mix_sources(none).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s1": 1.0})


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 2}, {f"s{i}": i + 1 for i in range(20)}, {"a": 1, None: 1e-9}, {"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.2999, "c": 0.0001}]
)
def test_mix_stays_within_one_block(weights):
    total, length = sum(weights.values()), 30_000
    order = mixing.block_order(weights, {s: int(w / total * length) + 1 for s, w in weights.items()}).to_pylist()
    done = Counter()
    for turn in order[: length - len(weights)]:
        assert turn["block"] == done[turn["source"]] and turn["release"] <= turn["slot"] < turn["deadline"]
        done[turn["source"]] += 1
        assert all(abs(done[s] - w / total * (turn["slot"] + 1)) < 1 + 1e-6 for s, w in weights.items())


def test_mix_of_a_source_that_outlasts_the_others():
    order = mixing.block_order({"a": 1.0, "b": 1e-6}, {"a": 3, "b": 50}).to_pylist()
    assert len(order) == 53 and all(turn["release"] <= turn["slot"] < turn["deadline"] for turn in order)
    assert order[-1]["slot"] >= 49_000_000


def test_quality_without_labels_scores_all_texts_alike(docs, none, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(none, quality.train_quality_model(none, labels)).count() == 0


def test_quality_learns_junk_passages(spark):
    # Made-up texts: half of them hold one shouting passage.
    rows = [(i, prose(i, 200) + (" BUY!! NOW!!" * 30 if i % 2 else "") + " " + prose(-i % 997, 60)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(902, None)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()}
    held = [i for i in range(300) if scores[i].held_out]
    assert len(held) > 30
    assert sum(scores[i].predicted == 1 - i % 2 for i in held) / len(held) > 0.95
    assert scores[900].score == scores[901].score and 0 <= scores[900].score <= 1


def test_attention_gradients():
    rng, model = np.random.default_rng(5), quality.AttentionModel.fresh()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, first, labels = rng.random((9, quality.FEATURES)), np.array([0, 4, 5, 9]), np.array([1.0, 0, 1])

    def loss():
        chance = model.forward(x, first)["chance"]
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for name, gradient in model.gradients(x, first, labels).items():
        at = tuple(rng.integers(n) for n in model.weights[name].shape)
        before, model.weights[name][at] = loss(), model.weights[name][at] + 1e-6
        slope = (loss() - before) / 1e-6
        model.weights[name][at] -= 1e-6
        assert slope == pytest.approx(gradient[at], abs=1e-5)


def test_token_counts_match_the_tokenizer(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts.items()}
    short = docs.filter("length(text) < 2000 or text is null")
    for row in token_counts.with_prefix_counts(short, path).withColumn("fit", token_counts.characters_within("prefix_tokens", 20)).collect():
        text = row.text or ""
        counts = [len(model.encode(text[:k])) for k in range(1, len(text) + 1)]
        assert row.prefix_tokens == counts
        assert row.fit == max([k for k, n in enumerate(counts, 1) if n <= 20], default=0)


@pytest.mark.parametrize("text", ["<s> </s> <unk> <0x0A>", "\n\n a", "a  b   c \n  d ", "if (x)\r\n\t\treturn   y;", "é ﬁ ▁▁x ▁", "hhhh)" * 9])
def test_prefix_counts_of_odd_texts(text):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = SentencePieceProcessor(model_file=path), token_counts.PrefixCounter(token_counts.read_pieces(path))
    assert counter.prefixes(text) == [len(model.encode(text[:k])) for k in range(1, len(text) + 1)]
    assert counter.count(text) == len(model.encode(text))


def test_rows_without_id_repeated_rows_and_clashing_names(spark):
    shared = "This line of the footer appears in many documents"
    texts = [prose(i, 60) + "\n" + shared for i in range(6)]
    rows = [(i, text, "a", 1, "x", 2) for i, text in enumerate(texts)]
    rows += [rows[0], (None, texts[1], "a", 1, "x", 2), (None, None, None, None, None, None), (None, texts[2], "a", 1, "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int, shared_keys string, kept_lines int")

    mixed = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in mixed) == Counter(row[:3] for row in rows)
    assert mixed[0].__fields__ == ["doc_id", "text", "source", "shared_keys", "kept_lines", "block", "release", "deadline", "slot"]

    clean = repeated_lines.drop_shared_lines(docs).collect()
    assert Counter(r.doc_id for r in clean) == Counter(row[0] for row in rows)
    assert {(r.doc_id, r.n_dropped) for r in clean} == {(i, int(i is not None and i < 5)) for i in [None, *range(6)]}
    assert {(r.shared_keys, r.kept_lines) for r in clean} == {("x", 2), (None, None)}

    groups = near_texts.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id or 0, r.kept) for r in groups) == sorted(
        (row[0] is None, row[0] or 0, row[0] or 0, True) for row in rows
    )

    whole = repeated_passages.remove_repeated_passages(docs, 64).collect()
    assert {r.doc_id: r.n_removed > 0 for r in whole} == {None: False, 0: True} | {i: False for i in range(1, 6)}

    model = quality.AttentionModel.fresh()
    assert Counter(quality.keep_good_texts(docs, model, 0.0).collect()) == Counter(docs.collect())
    assert quality.keep_good_texts(docs, model, 1.1).count() == 0
    leaks = benchmark_leaks.find_benchmark_leaks(docs, spark.createDataFrame([(7, texts[0]), (None, texts[3])], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(0, 7)]


def texts_moved(module, monkeypatch, run) -> list[set]:
    """The ids of the texts that each join with whole texts shuffles."""
    moved = []

    def parted(rows, keys, on):
        parts = graph.parted_by_keys(rows, keys, on)
        if "text" in rows.columns:
            moved.append({row.doc_id for row in parts[0].select("doc_id").collect()})
        return parts

    monkeypatch.setattr(module, "parted_by_keys", parted)
    run()
    return moved


def test_near_duplicates_move_only_texts_they_compare(docs, monkeypatch):
    assert texts_moved(near_texts, monkeypatch, lambda: near_texts.near_duplicate_groups(docs).collect()) == [{1, 3, 17}]


def test_repeated_passages_move_only_texts_they_cut(docs, monkeypatch):
    looked_at, cut = texts_moved(repeated_passages, monkeypatch, lambda: repeated_passages.remove_repeated_passages(docs, 400).collect())
    assert cut == {1, 3, 5, 6, 13, 17}
    assert looked_at <= cut


def test_rows_are_parted_by_keys(spark):
    rows = spark.createDataFrame([(i % 2000 if i % 7 else None, f"t{i}") for i in range(4000)], "id long, text string")
    keys = spark.createDataFrame([(i,) for i in [*range(0, 2000, 10), None, 5000]], "id long")
    found, others = (part.collect() for part in graph.parted_by_keys(rows, keys, "id"))
    assert sorted(found + others, key=lambda r: r.text) == sorted(rows.collect(), key=lambda r: r.text)
    assert {r.id for r in found} == set(range(0, 2000, 10))
    assert None in {r.id for r in others}
    assert graph.parted_by_keys(rows, keys.limit(0), "id")[0].isEmpty()
