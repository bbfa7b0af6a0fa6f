"""Corpus operators against brute force and the tokenizers library, on small made-up rows with odd ones among them."""

import base64
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderflow.llm import (
    bpe, chat, compression_score, fingerprints, language, mixing, near_duplicates, quality, severity, token_files,
)
from orderflow.llm.loaded import held_alone

WORDS = "the of and a river stone light carries under morning quiet paper winter glass road".split()


def made_up(n, seed=1):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) + draw.choice(["", "", ".", "\n"]) for _ in range(draw.randint(20, 60)))
            for _ in range(n)]


ODD = [None, "", " \n\t", "x", "It's 12  　ok  ", "日本語 \U0001f600!", "a" * 3000, "<|endoftext|> y<|endoftext|>",
       "café café İ ΣΑΣ", "same text here", "same text here"]


def table(spark, texts, **extra):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _words string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_equal_the_library(spark, tmp_path):
    texts = ODD + made_up(30)
    path, file = str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(table(spark, texts).repartition(3), path, file, end_id=2)
    got = {r["doc_id"]: r for r in token_files.read_token_documents(spark, path).collect()}
    library, start = Tokenizer.from_file(file), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 70_001, dtype=np.uint32)
    assert (token_files.unpack_planes(*token_files.pack_planes(ids)) == ids).all()


def test_prefix_encoding_equals_the_library():
    file = tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_file(file), bpe.PrefixEncoder(file)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(["a", "an", "in", "the", "s", "'", " ", "é", "1"]) for _ in range(30)) for _ in range(500)]
    ids, rows = own.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert ids[rows[i] : rows[i + 1]].tolist() == wanted, text
        assert own.decode(ids[rows[i] : rows[i + 1]]).decode() == library.decode(wanted, skip_special_tokens=False)


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(5), ODD + made_up(40, seed=5)
    for text in made_up(8, seed=5):  # copies with a few words changed
        for _ in range(4):
            words = text.split(" ")
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    got = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(table(spark, texts), width=2).collect()}
    sets = []
    for text in texts:
        words = [w.lower() for w in quality_words(text)]
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(words))
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_within_a_template(spark):
    """Texts of one template are a little too different to be linked, but for some pairs among them."""
    draw = random.Random(8)
    template = [f"t{i}" for i in range(400)]

    def changed(words, n):
        words = list(words)
        for at in draw.sample([i for i, w in enumerate(words) if w[0] == "t"], n):
            words[at] = f"c{draw.getrandbits(40)}"
        return words

    rows = [changed(template, 14) for _ in range(700)]
    for _ in range(150):
        start = changed(template, 4)
        rows += [changed(start, 10), changed(start, 10)]
    draw.shuffle(rows)
    pairs = [set(zip(r, r[1:])) for r in rows]
    code = {p: i for i, p in enumerate(sorted({p for r in pairs for p in r if p[0][0] == p[1][0] == "t"}))}
    held = np.zeros((len(rows), len(code)), np.float32)
    own = {}
    for i, r in enumerate(pairs):
        for p in r:
            if p in code:
                held[i, code[p]] = 1
            else:
                own.setdefault(p, []).append(i)
    both = held @ held.T
    for at in own.values():
        for i in at:
            for j in at:
                both[i, j] += 1
    sizes = np.diag(both)
    alike = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    lowest = np.arange(len(rows))
    while (lowest != (lower := np.where(alike, lowest, len(rows)).min(1))).any():
        lowest = lower
    assert 100 < (lowest != np.arange(len(rows))).sum() < 250
    found = near_duplicates.find_near_duplicates(table(spark, [" ".join(r) for r in rows]), width=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(lowest.tolist()))


def quality_words(text):
    return [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]


def test_members_of_a_bucket_are_compared_at_once(spark, monkeypatch):
    """Texts of a small template group need no further rounds that read all their texts again."""
    draw, passes, sketch = random.Random(3), [], near_duplicates.sketch_documents
    monkeypatch.setattr(near_duplicates, "sketch_documents", lambda *args: passes.append(args) or sketch(*args))
    texts = []
    for i in range(40):
        words = [f"t{k}" for k in range(400)]
        for at in draw.sample(range(399), 16):
            words[at] = f"c{i}-{at}"
        texts += [" ".join(words), " ".join(words[:-1] + ["end"])]
    found = near_duplicates.find_near_duplicates(table(spark, texts), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(80)}
    assert len(passes) == 1


def test_close_marks_equal_single_comparisons():
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.choice([3, 15, 17, 60]))) for _ in range(40)]
    texts += [text + " more" for text in texts]
    hashes, offsets = near_duplicates.shingle_sets(pa.array(texts), 2)
    marks, sizes = near_duplicates.set_marks(hashes, offsets), np.diff(offsets)
    groups = np.arange(80) % 7
    wanted = {
        (i, k) for k in range(10, 80) for i in range(k) if groups[i] != groups[k]
        and 180 * max(near_duplicates.differing_marks(marks[i], marks[k]), abs(sizes[i] - sizes[k])) <= 20 * (sizes[i] + sizes[k])
    }
    found = near_duplicates.close_marks(marks, sizes, groups, 10, 80)
    assert len(found) == len(set(found)) and set(found) == wanted and wanted


def test_dropping_near_duplicates_keeps_columns(spark):
    docs = table(spark, ODD)
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(ODD) - 1))


def test_quality_measures_equal_brute_force(spark):
    texts = ODD + made_up(10) + [" ".join(WORDS) + " " + " ".join(WORDS), "a b\na b\n\na b", "# * $ word " * 9]
    for r in quality.report(table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = quality_words(text), [x for x in text.split("\n") if quality_words(x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_keeping_good_texts_matches_the_report(spark):
    docs = table(spark, ODD + made_up(10))
    wanted = {r["doc_id"] for r in quality.report(docs).filter("kept").collect()}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == wanted


def test_mix_meets_targets(spark):
    docs = table(spark, made_up(300) + ODD)
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in plan:
        sizes[r["source"]] += r["size"]
    targets, left = {}, 1.5 * sum(sizes.values())
    weights = dict(zip(sorted(sizes), (5, 2, 1)))
    while weights:  # reshare what bounded sources leave
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if w * level >= 2 * sizes[s]]
        if not full:
            targets |= {s: w * level for s, w in weights.items()}
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= 2 * sizes[s]
            del weights[s]
    for source, target in targets.items():
        own = [r for r in plan if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=60)
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2 for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_chat_round_trip():
    # made-up turns that hold template marks
    turns = [("user", "<|end|> [INST] <\\|turn|>"), ("assistant", "</s>[/INST] <\\s>"), ("assistant", ""), ("user", "\n")]
    text, spans = chat.render(turns)
    assert [(chat.rearm(a), chat.rearm(b)) for a, b in chat._TURNS.findall(text)] == turns
    assert [chat.rearm(text[a:b]) for a, b in spans] == ["</s>[/INST] <\\s>", ""]


def test_chat_loss_covers_assistant_texts(spark):
    rows = [(1, 1, "assistant", "\n日本 \U0001f600 yes"), (1, 0, "user", "hi"), (1, 2, None, None), (2, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    done = chat.read_back(chat.format_conversations(turns, tokenizer("byte_bpe_50k.json")))
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in done.collect()}
    assert got == {1: (3, len(rows[0][3])), 2: (1, 0)}


def test_context_probabilities_add_up(spark):
    docs = table(spark, made_up(50))
    trie = compression_score.ContextTrie(compression_score.frequent_contexts(compression_score.count_training(docs)))
    chances = 10.0 ** trie.log.reshape(-1, trie.width).astype(float)
    unseen = 256 - (trie.width - 1)
    assert np.allclose(chances[:, :-1].sum(1) + unseen * chances[:, -1], 1, atol=1e-4)


def test_rare_contexts_add_up():
    column = pa.array(made_up(20))
    data, offsets = compression_score.text_bytes(column)
    stream, wanted, _ = compression_score.byte_stream(data, *compression_score.word_spans(data, offsets))
    full, parts = compression_score.grams(stream, wanted), []
    for length in range(compression_score.ORDER + 1):
        keys, n = np.unique(full & ((1 << 8 * (length + 1)) - 1), return_counts=True)
        _, context = np.unique(keys >> 8, return_inverse=True)
        common = np.bincount(context, n)[context] >= 30
        parts.append((keys[common], n[common]))
    trie = compression_score.ContextTrie(parts)
    keys, n = np.unique(full, return_counts=True)
    rare = ~np.isin(keys >> 8, trie.whole)
    assert 0 < rare.sum() < len(keys)
    own = compression_score.RareContexts(trie, keys[rare], n[rare])
    for context in own.contexts[:50]:
        asked = context << 8 | np.arange(256)
        node, _ = trie.descend(np.full(256, context))
        shorter = trie.log[node * trie.width + trie.code[np.arange(256)]].astype(float)
        assert (10 ** own.refine(asked, shorter)).sum() == pytest.approx(1, abs=1e-3)


def test_each_context_is_answered_in_one_row(spark):
    texts = made_up(20)
    answers = compression_score.asked_counts(compression_score.count_training(table(spark, texts))).toArrow()
    assert answers.group_by(["kind", "asked"]).aggregate([]).num_rows == answers.num_rows
    data, offsets = compression_score.text_bytes(pa.array(texts))
    stream, wanted, _ = compression_score.byte_stream(data, *compression_score.word_spans(data, offsets))
    full = compression_score.grams(stream, wanted)
    for length in range(1, compression_score.ORDER + 1):
        expected = np.unique(full & ((1 << 8 * (length + 1)) - 1), return_counts=True)
        for rows in (answers, pa.concat_tables([answers, answers])):  # a block may ask for a context twice
            keys, n = compression_score.unpack_answers(rows, length)
            assert (keys == expected[0]).all() and (n == expected[1]).all()


def test_scores_do_not_depend_on_the_size_of_the_trie(spark, monkeypatch):
    from pyspark.sql import functions as F

    docs, scores = table(spark, ODD + made_up(30)), []
    for contexts in (1 << 17, 40):  # all contexts in the trie, or the commonest alone
        monkeypatch.setattr(compression_score, "CONTEXTS", contexts)
        rows = compression_score.score_documents(docs, F.col("doc_id") % 3 > 0, blocks=2).orderBy("doc_id").collect()
        scores.append([r["score"] for r in rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_scores_of_odd_texts(spark):
    from pyspark.sql import functions as F

    texts = ODD + made_up(50) + ["the quiet river under light", "xqt zzkwq pfftv vvbnq jjkxz"]
    training = F.col("doc_id") < len(texts) - 2
    rows = compression_score.score_documents(table(spark, texts), training, blocks=3).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert rows[-2]["score"] > rows[-1]["score"] / 3  # text like the training texts is far likelier
    assert (rows[-2]["n_known"], rows[-1]["n_known"], rows[1]["n_tokens"]) == (6, 1, 1)


def test_fingerprints_estimate_sets():
    a, b = " ".join(made_up(20, 1)), " ".join(made_up(20, 1)[:15] + made_up(5, 2))
    x = fingerprints.sketch(pa.array([a, b, "", None, "short", a + b]))
    sets = [{t.encode()[i : i + 16] for i in range(len(t.encode()) - 15)} for t in (a, b)]
    share = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(fingerprints.resemblance(x[:1], x[1:2])[0] - share) < 0.15
    assert fingerprints.resemblance(x[2:3], x[3:4])[0] == 1 and fingerprints.resemblance(x[:1], x[2:3])[0] == 0
    assert fingerprints.containment(x[:1], x[5:])[0] > 0.9
    assert abs(fingerprints.shingle_count(x[:1])[0] / len(sets[0]) - 1) < 0.35
    assert (fingerprints.from_strings(fingerprints.to_strings(x)) == x).all()


def test_languages_are_told_apart(spark):
    french = "le la rivière lumière sous matin papier hiver verre route une des".split()
    texts = made_up(40) + [" ".join(random.Random(i).choices(french, k=30)) for i in range(40)]
    model = language.learn(pa.array(texts), ["en"] * 40 + ["fr"] * 40, tokenizer("byte_bpe_50k.tiktoken"))
    docs = table(spark, ["the quiet river", "la rivière", None, "12 !?", "the " * 20_000])
    got = [r["lang_pred"] for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert got == ["en", "fr", "und", "und", "en"]
    assert language.keep_identified(docs, model).count() == 3


def test_severity_orders_texts(spark):
    # made-up insult "blargh"
    clean = made_up(200)
    toxic = [t + " blargh" * (1 + i % 6) for i, t in enumerate(made_up(100, 9))]
    model = severity.learn(pa.array(clean + toxic), np.array([False] * 200 + [True] * 100))
    docs = table(spark, [made_up(1, 77)[0], "a Blargh!", "blargh " * 6, None])
    rows = severity.grade_documents(docs, model).orderBy("doc_id").collect()
    assert [r["toxic"] for r in rows] == [False, True, True, False]
    assert rows[0]["severity"] < rows[1]["severity"] < rows[2]["severity"] <= 3


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert mixing.plan_mix(none).count() == 0
    assert quality.keep_good(none).count() == 0
    texts, names = language.labelled_sample(none, 10)
    assert language.identify(none, language.learn(texts, names, tokenizer("byte_bpe_50k.tiktoken"))).count() == 0


def test_scores_without_training_texts(spark):
    from pyspark.sql import functions as F

    docs = table(spark, ["a b", None])
    rows = compression_score.score_documents(docs, F.lit(False), blocks=1).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(3, 0, 0), (1, 0, 0)]
    assert rows[0]["score"] == pytest.approx(4 * np.log10(1 / 256))
    assert compression_score.score_documents(docs.limit(0), F.lit(True), blocks=1).count() == 0


def test_marks_never_overstate_differences():
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=n)) for n in (1, 5, 40, 60, 300, 900) for _ in range(6)]
    hashes, offsets = near_duplicates.shingle_sets(pa.array(texts), 2)
    marks = near_duplicates.set_marks(hashes, offsets)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    for a, x in zip(marks, sets):
        for b, y in zip(marks, sets):
            assert near_duplicates.differing_marks(a, b) <= len(x ^ y)
    assert near_duplicates.set_marks(hashes[:0], np.zeros(2, np.int64)) == [bytes(8)]


def test_a_process_holds_one_vocabulary():
    made = []

    @held_alone
    def words(path):
        made.append(path)
        return [path]

    @held_alone
    def pieces(path):
        return {path}

    assert words("a") is words("a") and made == ["a"]
    assert pieces("a") == {"a"} and words("a") == ["a"] and made == ["a", "a"]


def test_long_words_sum_all_segmentations():
    path = tokenizer("byte_bpe_50k.tiktoken")
    model = language.learn(pa.array(made_up(20) + ["la rivière " * 9]), ["en"] * 20 + ["fr"], path)
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]): i for i, line in enumerate(f)}
    words = ["quietriver" * 10, "日本語の文章" * 8, "x" * 40, "ab"]
    data, offsets = language.text_bytes(pa.array([" ".join(words)]))
    starts, ends, _ = language.word_spans(data, offsets)
    flat, _ = language.Scorer(model)._words(data, starts, ends)
    for word, got in zip(words, flat.reshape(-1, 2)):
        text = b" " + word.encode()
        sums = [np.zeros(2)]
        for end in range(1, len(text) + 1):
            ways = [sums[a] + np.log(model.probabilities[pieces[text[a:end]]]) for a in range(end) if text[a:end] in pieces]
            sums.append(np.logaddexp.reduce(ways, axis=0))
        assert got == pytest.approx(sums[-1], rel=1e-9), word


def test_unlabelled_documents_keep_their_texts(spark):
    docs = table(spark, ["some text", "12 !?", None, "日本"]).drop("lang").selectExpr("*", "cast(null as string) lang")
    model = language.learn(*language.labelled_sample(docs, 10), tokenizer("byte_bpe_50k.tiktoken"))
    assert sorted(r["doc_id"] for r in language.keep_identified(docs, model).collect()) == [0, 3]


def test_long_words_equal_the_library():
    file, draw = tokenizer("word_bpe_49k.json"), random.Random(6)
    library, own = Tokenizer.from_file(file), bpe.PrefixEncoder(file)
    words = ["".join(draw.choices("etaoinshrdlu", k=n)) for n in (255, 256, 257, 70_000)] + ["the" * 500, "short"]
    ids, rows = own.encode(pa.array([" ".join(words), words[3]]))
    for i, text in enumerate([" ".join(words), words[3]]):
        assert ids[rows[i] : rows[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_copies_meet_targets_with_very_long_documents(spark):
    draw = random.Random(2)
    sizes = [draw.randint(1, 60) for _ in range(4000)] + [draw.randint(1000, 90_000) for _ in range(40)]
    docs = table(spark, ["w " * n for n in sizes])
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in plan if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=60)
    assert all(0 <= r["copies"] <= 2 for r in plan)
