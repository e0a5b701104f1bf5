"""Text operators against plain brute-force versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import decontaminate, importance, language, lines, ngram_lm, rules, simhash, textarrays

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def test_words_and_hashes_stay_within_texts():
    column = pa.array(["ab", "cd ab", None, "", " ab ", "é\x0bab"])
    for most in (1, 5, 1 << 20):
        found = []
        for _, _, data, offsets in textarrays.blocks(column, most):
            starts, ends, first = textarrays.words(data, offsets)
            hashes = textarrays.span_hashes(data, starts, ends)
            spans = [(data[a:b].tobytes(), h) for a, b, h in zip(starts, ends, hashes)]
            found += [spans[a:b] for a, b in zip(first, first[1:])]
        assert [[w for w, _ in x] for x in found] == [(t or "").encode().split() for t in column.to_pylist()]
        assert len({h for x in found for w, h in x if w == b"ab"}) == 1
        assert len({h for x in found for _, h in x}) == 3


def test_crafted_lines_differ():
    # The two words grow into each other: their hashes modulo 2**64 agree for any base.
    x, y = b"a", b"b"
    for _ in range(11):
        x, y = x + y, y + x
    data, at = np.frombuffer(x + y + x, np.uint8), np.arange(4) * len(x)
    weak, firm = (hashes(data, at[:-1], at[1:]) for hashes in (textarrays.span_hashes, textarrays.firm_hashes))
    assert weak[0] == weak[1]
    assert firm[0] == firm[2] != firm[1]


def test_shared_lines_go(odd_docs, odd_texts, no_docs):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").translate(LOWER)
    counts = Counter(k for _, t, *_ in odd_texts for k in {key(x) for x in (t or "").split("\n")})
    expected = []
    for i, t, *_ in odd_texts:
        kept = [x for x in (t or "").split("\n") if not key(x) or counts[key(x)] < 4]
        expected.append((i, "\n".join(kept), len((t or "").split("\n")), len((t or "").split("\n")) - len(kept)))
    found = lines.drop_shared_lines(odd_docs, min_docs=4)
    assert found.select("row.*").columns == odd_docs.columns
    assert sorted(map(tuple, found.select("row.doc_id", "found.*").collect())) == sorted(expected)
    assert sum(x[3] for x in expected) > 12
    assert lines.drop_shared_lines(no_docs).count() == 0


def test_one_document_keeps_each_shared_line(spark):
    copy = "\n".join(f"line {i} of a text with many copies" for i in range(5))
    rows = [(i, f"{copy}\nonly in {i}" if i == 7 else copy) for i in range(30, 2, -1)] + [(None, "no id")] * 12
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = lines.drop_shared_lines(docs, min_docs=10, keeper="doc_id").select("row.doc_id", "found.text").collect()
    assert {(r.doc_id, r.text) for r in found if r.text} == {(3, copy), (7, "only in 7"), (None, "no id")}
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_shared_lines(spark, docs, ""), "")
    assert (3, copy) in {tuple(r) for r in kept.collect()}


def test_perfect_hash_is_minimal():
    line, check = (textarrays.mix(np.arange(5000, dtype=np.uint64) + np.uint64(k)) for k in (1, 10**6))
    hashed = lines.perfect_hash(line, check)
    assert sorted(lines.places(hashed, line, check)) == list(range(5000))


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts, no_docs):
    def fingerprint(text):
        words = (text or "").encode().translate(LOWER).split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in odd_texts}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = simhash.near_duplicates(odd_docs)
    assert {(r.id, r.fingerprint % 2**64, r.component_id) for r in found.collect()} == \
        {(i, prints[i], root[i]) for i in prints}
    assert found.count() == len(odd_texts)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_crowded_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 8)
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 64)
    draw = np.random.default_rng(3)
    values = np.unique(draw.integers(0, 2**9, 150) | (draw.integers(0, 2, 150) << 40) | (draw.integers(0, 8, 150) << 50))
    prints = spark.createDataFrame([(int(v), i) for i, v in enumerate(values)], "fingerprint long, id long")
    near = np.bitwise_count(values[:, None] ^ values) <= 1
    root = np.arange(len(values))
    for _ in root:
        root = np.array([root[n].min() for n in near])
    found = {r.id: r.component_id for r in simhash.group(prints, 1).collect()}
    assert [found.get(i, i) for i in range(len(values))] == root.tolist()


def test_benchmark_passages_are_found_and_cut(spark, odd_docs, odd_texts, no_docs):
    long = odd_texts[27][1]
    items = [("a", " ".join(long.split()[50:75])), ("b", "two, WORDS"), ("c", None), ("d", " - "), ("e", "absent " * 12),
             ("a", odd_texts[12][1]), (None, "naïve")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().translate(LOWER).decode())
    windows = defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(name)
    expected = set()
    for i, t, *_ in odd_texts:
        w, hit, names = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (run := tuple(w[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[run]
        expected.add((i, len(w), len(hit), tuple(sorted(names - {None}))))
    found = decontaminate.find_passages(odd_docs, benchmark, clean=True).select("row.doc_id", "found.*").collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found} == expected
    for r in found:
        text = (odd_texts[r.doc_id][1] or "").encode()
        for span in reversed(r.spans):
            text = text[:span.begin] + text[span.end:]
        assert r.text == text.decode()
    assert decontaminate.find_passages(no_docs, benchmark).count() == 0
    assert decontaminate.find_passages(odd_docs, benchmark.limit(0)).filter("found.n_hit > 0").count() == 0


def test_language_model_is_a_distribution(odd_docs, odd_texts, no_docs):
    model = ngram_lm.train(odd_docs)
    tokens = lambda t: [*(t or "").encode().translate(LOWER).split(), None]
    counts = Counter(x for _, t, *_ in odd_texts for x in tokens(t))
    assert (model.n_tokens, model.n_distinct) == (sum(counts.values()), len(counts))
    data = np.frombuffer(b" ".join(k for k in counts if k), np.uint8)
    hashes, _ = ngram_lm.tokens(data, np.array([0, len(data)]))
    ids, seen = model.ids(hashes)
    assert sorted(seen) == sorted(counts.values())
    for context in [ngram_lm.START, ngram_lm.RARE, *ids[:5]]:
        total = 10 ** model.log10(np.append(ids, ngram_lm.RARE), np.full(len(ids) + 1, context), {})
        assert math.isclose(total.sum(), 1, rel_tol=1e-6)  # all words and one unseen
    for r in ngram_lm.score(odd_docs, model).select("row.doc_id", "found.*").collect():
        w = tokens(odd_texts[r.doc_id][1])
        base = sum(math.log10((counts[x] + 1) / (model.n_tokens + model.n_distinct + 1)) for x in w)
        assert (r.n_tokens, r.n_known) == (len(w), len(w)) and math.isclose(r.base_score, base, rel_tol=1e-9)
    assert ngram_lm.score(no_docs, ngram_lm.train(no_docs)).count() == 0


def test_scores_are_those_of_a_plain_kneser_ney_model(odd_docs, odd_texts):
    tokens = lambda t: [*(t or "").encode().translate(LOWER).split(), None]
    texts = [tokens(t) for _, t, *_ in odd_texts]
    seen = Counter(w for t in texts for w in t)
    known = lambda w: w if seen[w] > 1 else "rare"
    pairs = Counter(p for t in texts for p in zip(["start", *map(known, t)], map(known, t)))
    before, after = Counter(w for _, w in pairs), defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)

    def discount(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        of = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        return lambda c: of[min(c, 3) - 1] if c else 0

    d, lower_d, words = discount(pairs.values()), discount(before.values()), {*map(known, seen), "rare"}
    spread = sum(map(lower_d, before.values())) / len(pairs)

    def probability(v, w):
        lower = (before[w] - lower_d(before[w])) / len(pairs) + spread / len(words)
        p = (pairs[v, w] - d(pairs[v, w])) / sum(after[v]) + sum(map(d, after[v])) / sum(after[v]) * lower
        return p / (sum(n == 1 for n in seen.values()) + 1 if w == "rare" else 1)

    found = {r.doc_id: r.score for r in ngram_lm.score(odd_docs, ngram_lm.train(odd_docs)).select("row.doc_id", "found.score").collect()}
    for (i, *_), text in zip(odd_texts, texts):
        classes = [known(w) for w in text]
        assert math.isclose(found[i], sum(math.log10(probability(*p)) for p in zip(["start", *classes], classes)), rel_tol=1e-9)


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    # Made-up languages: each has its own letters.
    draw = np.random.default_rng(5)
    rows = [(i, " ".join("".join(draw.choice(list(letters), 5)) for _ in range(30)), name)
            for name, letters in (("aa", "abcde"), ("bb", "defgh")) for i in range(60)]
    labelled = spark.createDataFrame([*rows, (0, None, "aa"), (0, "abc", None)], "doc_id long, text string, lang string")
    known = language.train(labelled)
    found = language.identify(labelled.dropna(), known).withColumnRenamed("lang_pred", "p")
    assert found.filter("score < 0.5 or p = 'und'").count() == 0
    texts = spark.createDataFrame([(1, "abcab bacde"), (2, "GHFGH"), (3, None), (4, "12 %"), (5, "")], "doc_id long, text string")
    assert {r.id: r.lang_pred for r in language.identify(texts, known).collect()} == \
        {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert language.identify(no_docs, known).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, language.train(labelled.limit(0))).collect()} == {"und"}


def test_resampling_prefers_texts_like_the_target(spark, odd_docs, no_docs):
    rows = [(i, ("good plain words here " if i % 2 else "spam $$$ click now ") * 20) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    found = importance.resample(docs, docs.filter("doc_id % 4 = 1"), 0.4)
    kept = [r.id for r in found.filter("kept").collect()]
    assert len(kept) == round(0.4 * 202) and all(i % 2 for i in kept)
    assert importance.resample(odd_docs, no_docs, 0.5).count() == odd_docs.count()
    assert importance.resample(no_docs, no_docs, 0.5).count() == 0


def test_quality_measures(odd_docs, odd_texts, no_docs):
    expected = set()
    for i, t, *_ in odd_texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {k for j, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in (j, j + 1, j + 2)}
        full = [x for x in (t or "").split("\n") if x.encode().split()]
        expected.add((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(full) - len(set(full)),
                      len(repeated)))
    found = odd_docs.select("doc_id", rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    assert set(map(tuple, found.collect())) == expected
    assert "Python" not in found._jdf.queryExecution().toString()
    kept = {r.doc_id for r in rules.keep_good(odd_docs, rules=rules.BASE_RULES).collect()}
    assert kept == {i for i, n, _, _, _, repeated in expected if n >= 50 and 100 * repeated <= 50 * n}
    assert rules.keep_good(no_docs).count() == 0


def test_abusive_terms_are_learned_and_counted_per_word(spark, no_docs):
    # Made-up texts: in the toxic ones every twentieth word is a made-up insult in another language.
    plain = "der Fluss fließt über viele Steine ins Tal und das Wasser ist kalt wie Eis im Winter heute".split()
    rows = [(i, " ".join([*plain, "Blödkopf!" if i % 4 == 0 else "Nachbar."] * 4), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = rules.learn_abusive_terms(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert learned == ["blödkopf"]
    rejected = rules.abusive(learned).rejects(F.col("text"))
    assert docs.filter(rejected != (F.col("toxic") == 1)).count() == 0
    long = spark.createDataFrame([(" ".join(plain * 20) + " Blödkopf",)], "text string")
    assert long.filter(rejected).count() == 0
    assert rules.learn_abusive_terms(no_docs, docs.select("doc_id", "toxic").limit(0)) == []


def test_rule_order_leaves_the_verdict(odd_docs):
    text = F.col("text")
    both = [rules.rejected(text, order) for order in (list(rules.FORM_RULES), list(rules.FORM_RULES)[::-1])]
    assert odd_docs.filter(both[0] != both[1]).count() == 0
