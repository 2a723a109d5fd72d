"""Each text operator against a plain version of itself, on small rows with nulls, repeats, ties and clashing names."""

from __future__ import annotations

import io
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyline.llm import chat_format, decontamination, encoders, licenses, mixing, pseudonyms, quality_classifier
from rallyline.llm import quality_rules, simhash, token_counts, token_files
from rallyline.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, print string, key string"
WORDS = "the of and river stone light makes over under seven small bright water field house garden never".split()


def text(seed: int, words: int = 120) -> str:
    """An invented text."""
    picked = np.random.default_rng(seed).choice(WORDS, words)
    return " ".join(f"{w}{'.' if i % 9 == 8 else ''}" for i, w in enumerate(picked))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls in every column, a repeated row, a repeated id, an empty and a long text, and clashing columns."""
    rows = [(i, text(i), "en", f"s{i % 3}", 0, "x", None) for i in range(30)]
    rows += [rows[3], (4, text(99), None, None, None, None, None), (None, text(98), "en", "s1", 1, "y", "k")]
    rows += [(40, None, "en", "s0", 0, "x", None), (41, "", "en", "s0", 0, "x", None), (42, text(97, 20_000), "de", None, 0, "", "")]
    rows += [(43, text(5), "en", "s2", 0, "x", None), (44, "### $$$ &&& " * 40, "en", "s1", 0, "x", None)]
    return spark.createDataFrame(rows, DOCS)


def same_rows(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_operators_take_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert quality_rules.keep_good(none).count() == 0
    assert simhash.keep_one_per_group(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontamination.drop_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert token_files.store_tokens(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0
    assert quality_classifier.fit(spark.createDataFrame([], "statistics array<double>, label int")) is None


def plain_counts(t: str | None) -> tuple:
    t = t or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", t)
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_counts(spark):
    texts = ["a b c a b c d", "é è\n\n é è\né è\n é è", "x\x0by\x1cz &<>", None, "", " ", "a\tb\r\nc", "w " * 3000, text(1)]
    measured = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "m")
    for r in measured.collect():
        m = r.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_counts(texts[r.doc_id])


def test_quality_rules_keep_rows_as_they_are(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert {40, 41, 44} & ids == set() and {0, 3, 4, None} <= ids
    assert not same_rows(kept) - same_rows(docs)


@pytest.mark.parametrize("size", [100, 400])
def test_junk_is_dropped_whatever_its_part_of_a_source(spark, size):
    # Invented texts; those with an odd number in the first source are junk.
    rows = [(s * size + i, text(i) + " $$$$ ####" * (12 * (s == 0 and i % 2)), "en", f"s{s}") for s in range(4) for i in range(size)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, t, _, _ in rows if "$" not in t}


def plain_fingerprint(t: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB é\n\t.", max_size=60))
@settings(max_examples=100, deadline=None)
def test_fingerprint_equals_plain_version(t):
    assert simhash.fingerprint(t) == plain_fingerprint(t)


def test_links_are_all_pairs_within_the_distance(spark):
    rng = np.random.default_rng(1)
    prints = {0, -1}
    for center in rng.integers(-(2**63), 2**63 - 1, 30):
        for _ in range(8):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
            prints.add(int(np.uint64(int(center) & (2**64 - 1) ^ flips).astype(np.int64)))
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = [frozenset(r) for r in simhash.links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_one_row_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    rows = kept.collect()
    assert kept.schema == docs.schema and not same_rows(kept) - same_rows(docs)
    assert Counter(r.doc_id for r in rows)[3] == 1 and 43 not in {r.doc_id for r in rows} and 5 in {r.doc_id for r in rows}
    assert [r.doc_id for r in rows if not r.text] == [40]


def test_leaks_copied_shouted_and_reworded(spark, docs):
    asked = "On Monday Anna Smith buys 12 apples and 3 kg of flour, then Anna gives 5 apples to her brother Tom."
    items = spark.createDataFrame([(1, asked), (2, None), (3, text(555, 30))], "item_id long, text string")
    told = [(1, f"{text(7)}\n{asked}"), (2, f"{text(8)}\n{asked.upper()}\n"), (3, text(9)), (None, asked), (5, None)]
    told.append((4, asked.replace("Anna", "Berta").replace("12", "40").replace("Tom", "Max")))
    told.append((6, asked.replace("Anna Smith", "Berta Smith").replace("5", "6")))  # one name, two values
    rows = spark.createDataFrame(told, "doc_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.leaks(rows, items).collect()}
    assert found == {1: False, 2: False, None: False, 4: True}
    left = decontamination.drop_leaks(rows.withColumn("item_id", rows.doc_id), items)
    assert left.columns == ["doc_id", "text", "item_id"] and {r.doc_id for r in left.collect()} == {3, 5, 6}
    assert decontamination.leaks(docs, items).count() == 0


def plain_targets(sizes: list[int]) -> list[float]:
    weights, left, open_ = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), set(range(len(sizes)))
    target = [0.0] * len(sizes)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > 2 * sizes[i]}
        for i in full or open_:
            target[i] = 2.0 * sizes[i] if full else level * weights[i]
        if not full:
            break
        left, open_ = left - sum(target[i] for i in full), open_ - full
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1000, 20, 30], [5], [0, 10, 0], [0, 0]])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}" if i else None, n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    order = [*range(1, len(sizes)), 0]  # null comes last
    assert [found[f"s{i}" if i else None] for i in order] == pytest.approx(plain_targets([sizes[i] for i in order]))


def test_mix_meets_targets_to_the_word(spark):
    rows = [(i, text(i, 5 + i % 50), None if i % 7 == 0 else f"s{i % 4}", i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    limits = {r.source: r.target for r in mixing.cuts(mixing.sized(docs)).collect()}
    mixed = mixing.mix(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    assert all(taken[s] == round(target) for s, target in limits.items())
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2 and all(whole[r.doc_id].startswith(r.text) for r in mixed)
    assert sum(whole[r.doc_id] != r.text for r in mixed) <= len(limits)


def test_one_long_document_is_cut(spark):
    docs = spark.createDataFrame([(1, " a\tb  c " * 30_000, "s1"), (2, "x " * 10, "s2")], "doc_id long, text string, source string")
    mixed = [(r.source, len(r.text.split())) for r in mixing.mix(docs, most_repeats=2.0, mix_share=0.5).collect()]
    assert sum(n for s, n in mixed if s == "s1") == 44_985 and sum(n for s, n in mixed if s == "s2") == 20


def test_token_files_round_trip_and_random_access(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    plain = Tokenizer.from_file(path)
    odd = [(50, "It's école. ~ a~b ... x.#,  y z \x1c don't!! 3.14 <|endoftext|> İI ΑΣ."), (51, "~"), (52, "~ ~")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(rows, folder, path, text_bytes_per_file=20_000)
    expected = {(r.doc_id, r.text): [*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in rows.collect()}
    table = sorted(token_files.token_table(spark, folder).collect(), key=lambda r: r.start)
    assert len(table) == rows.count() and [r.doc_id for r in table][1:] == sorted(r.doc_id for r in table if r.doc_id is not None)
    assert [r.start for r in table] == [0, *np.cumsum([r.n_tokens for r in table])[:-1]]
    files = [token_files.TokenFile(io.BytesIO((tmp_path / "tokens" / f).read_bytes())) for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) > 1
    for (doc_id, t), ids in expected.items():
        if doc_id is not None:
            assert ids in [x.tolist() for f in files for x in f.find(doc_id)], t


def test_damaged_token_file_is_noticed():
    frames = b"".join(
        x + token_files.SEPARATOR
        for part in token_files._frames([_batch([1], ["river stone"])], encoders.word_encoder(token_files.default_tokenizer()), 1, 0)
        for x in part
    )
    assert len(token_files.TokenFile(io.BytesIO(frames)).ids(0)) == 3
    with pytest.raises(Exception):
        token_files.TokenFile(io.BytesIO(frames[:8] + b"\x00\x00" + frames[10:])).ids(0)


def _batch(ids, texts):
    import pyarrow as pa

    return pa.RecordBatch.from_pydict({"doc_id": ids, "text": texts})


def plain_pieces(word: str, counter: token_counts.TrieCounter) -> int:
    """Best split over every way to cut the word."""
    spelled = token_counts.SPACE + word
    best = [(0.0, 0)]
    for end in range(1, len(spelled) + 1):
        size = len(spelled[end - 1].encode())
        ways = [(best[end - 1][0] + size * counter.byte_score, best[end - 1][1] - size)]
        ways += [(best[s][0] + counter.scores[spelled[s:end]], best[s][1] - 1) for s in range(end) if spelled[s:end] in counter.scores]
        best.append(max(ways))
    return -best[-1][1]


@given(st.lists(st.text(alphabet="abcß", min_size=1, max_size=9), unique=True))
@settings(max_examples=100, deadline=None)
def test_trie_counts_equal_word_by_word_splits(words):
    pieces = ["▁", "a", "b", "ab", "abc", "▁ab", "bca", "cab", "▁abca"]
    counter = token_counts.TrieCounter({p: -1.0 - 0.3 * i for i, p in enumerate(pieces)})
    assert counter.counts(words).tolist() == [plain_pieces(w, counter) for w in words]


def test_licences_in_any_spelling(spark):
    mit = "Copyright (c) 2031 Someone\n\n" + licenses.TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-license")
    rows = [(1, mit), (2, f"{text(1)}\nReleased under the MIT Licence!\n{text(2)}"), (3, text(3)), (4, None), (5, ""),
            (6, f"{text(1)}\n\n{licenses.TEXTS['BSD-3-Clause']}"), (2, "licensed under CC BY-NC 4.0"), (7, "under the river")]
    found = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], True), 2: (["CC-BY-NC-4.0", "MIT"], True), 6: (["BSD-3-Clause"], False)}
    known = [*licenses.TEXTS.values(), *(t for _, t in licenses.notices())]
    assert all(re.search(licenses.MARKS.removeprefix("(?i)"), t, re.I) for t in known)


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data; the last line only looks like it.
    values = ["4845168114407329", "4845-1681-1440-7329", "+1 (217) 555-7713", "078-05-1120", "129.38.82.176", "1984-02-29",
              "jo.smith@mail.example.com"]
    fakes = "4845168114407328 999.1.1.1 1985-02-29 12 of 30"
    rows = [(i, f"x {v}, y") for i, v in enumerate(values)] + [(10, fakes), (11, None), (12, ""), (13, f"{values[0]} {values[0]}")]
    docs = spark.createDataFrame(rows, "found long, text string")
    out = {r.found: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[0-9]", "0", t))
    for i, v in enumerate(values):
        assert v not in out[i] and (i == 4 or shape(out[i]) == shape(rows[i][1]))
    assert (out[10], out[11], out[12]) == (fakes, None, "")
    new = out[0].split()[1].rstrip(",")
    assert out[13] == f"{new} {new}" and out[1].replace("-", "") == out[0]
    days = spark.range(0, 73049, 37).selectExpr("cast(date_add(date'1900-01-01', cast(id as int)) as string) d")
    moved = days.select(pseudonyms.pseudonym(days.d, "k").alias("p"))
    assert moved.where("p between '1900-01-01' and '2099-12-31'").distinct().count() == days.count()


def test_classifier_on_held_out_texts(spark):
    rows = [(i, text(i) if i % 3 else "$$ " * 20 + text(i, 40).upper(), int(i % 3 > 0)) for i in range(400)] + [(400, None, 0), (401, "", 0)]
    docs = quality_classifier.described(spark.createDataFrame(rows, "doc_id long, text string, label int"), keep=["doc_id", "label"])
    model = quality_classifier.fit(docs.where("doc_id % 5 != 0"))
    scored = quality_classifier.score(docs, model, keep=["doc_id", "label"]).collect()
    held = [r for r in scored if r.doc_id % 5 == 0]
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.3) == r.label for r in held]) > 0.95


def test_isotonic_is_the_closest_rising_sequence():
    found = quality_classifier.isotonic(np.array([1, 1, 0, 2, 1.0]), np.array([1, 0, 0, 1, 1.0]))
    assert found.tolist() == [0.5, 0.5, 0.5, 0.5, 1.0]


@given(st.lists(st.sampled_from([*chat_format.MARKS, "\\", "<", "/s>", "[", "a"])).map("".join))
@settings(max_examples=300, deadline=None)
def test_escapes_can_be_undone(t):
    escaped = chat_format.escape(t)
    assert chat_format.unescape(escaped) == t and not any(m in escaped for m in chat_format.MARKS)


def test_conversations_read_back_across_parts(spark):
    # Invented turns, some of which imitate the template.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "</s>[ASSISTANT] hi"), (1, 2, "assistant", "né <s>"), (1, 3, "tool\n", "x"),
             (1, 4, "assistant", "done"), (2, 0, "assistant", None), (None, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for most in (1, 1 << 20):
        formatted = chat_format.format_conversations(frame, ranks, most)
        found = {r.conv_id: r for r in chat_format.read_back(formatted, ranks).collect()}
        said = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:5])
        assert found[1].n_turns == 5 and found[1].turns_sha256 == chat_format.hashlib.sha256(said.encode()).hexdigest()
        assert found[1].loss_chars == 10 and found[1].loss_sha256 == chat_format.hashlib.sha256("né <s>done".encode()).hexdigest()
        assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (1, 0, 1)


def test_one_more_text_changes_no_verdict(spark):
    """A source of 199 texts is judged like one of 200, and its junk is dropped at both sizes."""
    others = [(i, text(i, 60 + i % 30), "en", f"s{i % 5}") for i in range(1000, 1400)]
    junk = [(i, f"{text(i, 80)} {'### ' * 60}", "en", "new") for i in range(70)]
    verdicts = []
    for size in (199, 200):
        rows = others + junk + [(i, f"{text(i, 100)} {'# ' * (i % 7)}", "en", "new") for i in range(70, size)]
        kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        verdicts.append({r.doc_id for r in kept.collect() if r.doc_id < 199})
    assert verdicts[0] == verdicts[1] == set(range(70, 199))
