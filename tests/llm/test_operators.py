"""The training-data operators against brute force, round trips and odd rows.

All texts, numbers and addresses here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from topicmill.llm import decontaminate, licenses, line_rules, packing, phrase_dedup, pseudonyms, quality_neighbours, simhash_dedup, toxicity, url_filter
from topicmill.llm.graph import components

WORDS = [a + b for a in ("ta", "ri", "mo", "se", "ku") for b in ("len", "dor", "vak", "nis", "pel", "gum")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_docs(spark, texts):
    """The texts with null, empty, repeated and very long rows, and clashing extra columns."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(900, None, "x"), (901, "", "x"), (902, " \t\n", None), (None, texts[0], "x"), (903, prose(7, 30_000), "x"), (0, texts[0], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("label", F.lit(1)).withColumn("n", F.lit("n"))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(1, 60)
    texts = [shared, f"{prose(2, 30)} {shared} {prose(3, 30)}", shared.replace("talen", "ridor", 1), prose(4, 200), f"{prose(5, 25)}\n{prose(5, 25)}"]
    return odd_docs(spark, texts).persist()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeated_passages_match_brute_force(docs):
    all_rows = [(r.doc_id, r.text) for r in docs.collect()]
    order = lambda i, at: (i is not None, i or 0, at)
    first, want = {}, []
    for i, text in all_rows:
        words = (text or "").encode().split()
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            first[key] = min(first.get(key, order(i, at)), order(i, at))
    for i, text in all_rows:
        words = (text or "").encode().split()
        gone = {k for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] < order(i, at) for k in range(at, at + 20)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert rows(phrase_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")) == sorted(want, key=str)


def test_fingerprints_and_components_match_brute_force(docs):
    def code(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    found = simhash_dedup.simhash_components(docs).collect()
    codes = {(r.doc_id, r.text): code(r.text) for r in docs.collect()}
    assert sorted(r.code & (1 << 64) - 1 for r in found) == sorted(code(r.text) for r in docs.collect())
    group = {c: c for c in codes.values()}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    lowest = {}
    for (i, _), c in codes.items():
        if i is not None:
            lowest[group[c]] = min(lowest.get(group[c], i), i)
    assert all(r.component_id == lowest[group[r.code & (1 << 64) - 1]] for r in found)
    kept = simhash_dedup.first_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(lowest.values()) and kept.columns == docs.columns


def test_close_pairs_are_complete():
    rng = np.random.default_rng(3)
    codes = {int(x) for x in rng.integers(0, 1 << 63, 40)}
    codes |= {c ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)) for c in list(codes) for _ in range(12)}
    codes = np.array(sorted(codes), np.uint64)
    a, b = simhash_dedup.close_pairs(codes, 22, 2)
    want = {(i, j) for i in range(len(codes)) for j in range(i) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 2 and int(codes[i]) >> 42 == int(codes[j]) >> 42}
    assert {(max(x), min(x)) for x in zip(a.tolist(), b.tolist())} == want


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(1000, 1001)], "a long, b long"))
    found = {r.node: r.root for r in components(edges).collect()}
    assert len({found[i] for i in range(301)}) == 1 and found[1000] == found[1001] != found[0]


def test_leaks_are_found_within_the_edit_distance(spark):
    items = [(i, prose(100 + i, 15 + i)) for i in range(30)] + [(90, None), (91, ""), (92, "too short")]
    texts = []
    for i, text in items[:30]:
        words = text.split()
        for k in range(len(words) // 10):
            words[(7 * k + 3) % len(words)] = "changed"
        texts.append(f"{prose(i, 40)} {' '.join(words).upper()}. {prose(50 + i, 40)}")
    clean = [prose(1000 + i, 300) for i in range(40)]
    docs = odd_docs(spark, texts + clean)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {(i, i) for i in range(30)} <= found and all(d is None or d < 30 for d, _ in found)
    kept = decontaminate.without_leaks(docs, benchmark, block_items=10)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(30, 70), 900, 901, 902, 903}


@pytest.mark.parametrize("share", [0.2, 0.4])
def test_items_with_all_kinds_of_edits_are_found_as_by_brute_force(share):
    n, r = 20, random.Random(20)
    word = lambda: f"w{r.randrange(5000)}"
    items, texts = [], []
    for i in range(150):
        words = [word() for _ in range(n)]
        items.append((i, " ".join(words).encode()))
        before = [word() for _ in range(40)]
        for _ in range(int(share * n + 1e-9)):
            at, kind = r.randrange(len(words)), r.randrange(3)
            words[at : at + (kind != 1)] = [] if kind == 2 else [f"new{r.randrange(10**9)}"]
        texts.append(" ".join(before + words + [word() for _ in range(40)]).encode())
    index = decontaminate.ItemIndex(items, share, 8)
    near = {i for i, text in enumerate(texts) if decontaminate.closest_end(index.words[i], decontaminate._hashes(text))[0] <= index.edits[i]}
    assert len(near) == 150 and near == {i for i, text in enumerate(texts) if i in {leak[0] for leak in index.leaks(text)}}


def test_items_with_repeated_and_null_ids_are_all_searched(spark):
    items = [(i, prose(200 + k, 20)) for k, i in enumerate((1, 1, 1, None, None))]
    docs = odd_docs(spark, [f"{prose(k, 30)} {text}" for k, (_, text) in enumerate(items)] + [prose(70, 90)]).where("doc_id is not null").dropDuplicates(["doc_id"])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_items in (2, 100):
        found = decontaminate.find_leaks(docs, benchmark, block_items=block_items).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(k, i) for k, (i, _) in enumerate(items)]
        assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark, block_items=block_items).collect()} == {5, 900, 901, 902, 903}


@pytest.mark.parametrize("item", ["Привет Мир как твои дела сегодня утром друг мой", "L'École était près de la forêt où dormait Édouard le Grand", "ΟΔΟΣ και σπίτι στην άκρη της μεγάλης πόλης εδώ"])
def test_letter_case_does_not_count_in_any_script(spark, item):
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {text} {prose(i + 9, 20)}") for i, text in enumerate((item, item.upper(), item.lower()))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.edits) for r in found) == [(0, 0), (1, 0), (2, 0)]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    chinese = "春天的花园里有许多红色和白色的花朵"
    docs = spark.createDataFrame([(0, f"{prose(1, 9)} Blue, whale song! {prose(2, 9)} blue whale song"), (1, f"昨天{chinese}很好看"), (2, "blue whale"), (3, None), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "blue whale song"), (8, chinese), (9, "..."), (10, "花园")], "item_id long, text string")
    assert rows(decontaminate.find_leaks(docs, benchmark)) == [(0, 7, 12, 3, 0), (1, 10, 7, 2, 0), (1, 8, 19, 17, 0)]
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).orderBy("doc_id").collect()] == [0, 2, 3, 4]


def test_pseudonyms_keep_formats_links_and_checksums(spark):
    text = "a.b7@mail.example.com 10.20.30.40 4111 1111 1111 1111 +1 (555) 010-9999 2024-02-29 31.12.1999 5500-0000-0000-0004"
    values = [f"+1-555-{i:07d}" for i in range(3000)]
    docs = odd_docs(spark, [text, f"again {text}", " ".join(values), "no 12 digits"])
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(docs.where("text is not null and doc_id is not null"), "k").collect()}
    new = found[0].text
    assert found[1].text == f"again {new}" and found[3].text == "no 12 digits" and found[0].n_pseudonyms == 7
    assert not set(re.findall(r"\S{6,}", text)) & set(re.findall(r"\S{6,}", new))
    assert re.fullmatch(r"[a-z]\.[a-z]\d@mail\.example\.com (\d+\.){3}\d+ (\d{4} ){4}\+1 \(\d{3}\) \d{3}-\d{4} \d{4}-\d\d-\d\d \d\d\.\d\d\.\d{4} \d{4}(-\d{4}){3}", new)
    assert len(set(found[2].text.split())) == 3000 and {len(x) for x in found[2].text.split()} == {14} and not set(found[2].text.split()) <= set(values)

    def checksum(digits):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10

    cards = re.findall(r"(?<![\d.])(?:\d{4}[ -]){3}\d{4}", new)
    assert [checksum(re.sub("[ -]", "", c)) for c in cards] == [0, 0]
    assert pseudonyms.pseudonymise(docs, "k").where("doc_id = 900").first().text is None


def test_only_values_that_pass_the_check_of_their_format_get_pseudonyms(spark):
    clean = ["4111 1111 1111 1112", "4111111111111112", "1234567890", "2023-02-30", "31.04.2020", "13/32/2020", "10.20.30.256", "1.2.3.4.5", "000-12-3456", "+5 10 20"]
    private = ["4111111111111111", "3782 822463 10005", "2024-02-29", "12/31/1999", "1066-10-14", "010.020.030.040", "555-010-9999", "030 1234567", "123-45-6789"]
    texts = [f"x {value} y" for value in clean + private] + ["since 1990 4111 1111 1111 1111 12 times"]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(odd_docs(spark, texts).where("source = 'x' and doc_id < 900"), "k").collect()}
    assert [found[i].text for i in range(len(clean))] == texts[: len(clean)] and not any(found[i].n_pseudonyms for i in range(len(clean)))
    for i in range(len(clean), len(texts) - 1):
        assert found[i].text != texts[i] and found[i].n_pseudonyms == 1 and re.sub(r"\d", "9", found[i].text) == re.sub(r"\d", "9", texts[i])
    assert re.fullmatch(r"since 1990 (?!4111 1111 1111 1111)(\d{4} ){4}12 times", found[len(texts) - 1].text)


def test_equal_values_stay_linked_however_they_are_written(spark):
    # Made-up numbers and dates for the test.
    same = [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"], ["+49 30 1234567", "+49301234567", "+49 (30) 123-4567"],
        ["555-010-9999", "555 010 9999"], ["1999-12-31", "31.12.1999", "31/12/1999", "12/31/1999"], ["2001-02-03", "03.02.2001", "03/02/2001"],
    ]
    docs = spark.createDataFrame([(i, value) for i, values in enumerate(same) for value in values], "kind int, text string")
    found = {}
    for r in pseudonyms.pseudonymise(docs.withColumn("old", docs.text), "k").collect():
        assert r.text != r.old and re.sub(r"\d", "9", r.text) == re.sub(r"\d", "9", r.old)
        parts = re.findall(r"\d+", r.text)
        day = parts if len(parts[0]) == 4 else [parts[2], parts[0], parts[1]] if r.old == "12/31/1999" else parts[::-1]
        found.setdefault(r.kind, set()).add("".join(day if r.kind > 2 else parts))
    assert [len(x) for x in found.values()] == [1] * len(same)


def test_dates_with_the_month_first_stay_different_dates(spark):
    days = [f"{m:02d}/{d}/{y}" for y in (1999, 2000) for m in range(1, 13) for d in range(13, 29)] + [f"{d:02d}/{m:02d}/1999" for d in range(1, 29) for m in range(1, 13)]
    new = pseudonyms.pseudonymise(spark.createDataFrame([(" ".join(days),)], "text string"), "k").first().text.split()
    assert len(set(new)) == len(set(days)) and all(int(x[3:5]) > 12 for x in new[:384]) and all(int(x[3:5]) < 13 for x in new[384:])


def test_word_rules_match_brute_force(docs):
    for r in line_rules.judge_lines(docs, host="source", least=2).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        again = {k for places in at.values() if len(places) > 1 for i in places for k in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(again), len(lines) - len(set(lines)))


def test_lines_common_to_a_host_are_not_counted(spark):
    banner = "Sign in to read more of this and many other stories today"
    texts = [f"{banner} {i}\n{prose(i, 40)}" for i in range(20)] + [f"{banner}\nfew words"]
    found = {r.doc_id: r for r in line_rules.judge_lines(odd_docs(spark, texts), host="source").where("doc_id is not null").collect()}
    assert found[3].kept and found[3].n_common_words == 13 and not found[20].kept and not found[20].base_failed


def test_lines_common_to_a_host_are_removed_from_the_text(spark):
    banner = "Sign in to read more of this and many other stories today"
    texts = [f"{banner} {i}\n{prose(i, 20)}\n\n{prose(i + 50, 20)}\n--- 12" for i in range(12)] + [f"{prose(99, 12)}\n"]
    found = {r.doc_id: r for r in line_rules.judge_lines(odd_docs(spark, texts), host="source").where("doc_id is not null").collect()}
    assert found[3].clean_text == f"{prose(3, 20)}\n\n{prose(53, 20)}" and found[3].text == texts[3]
    assert found[12].clean_text == texts[12] and found[900].clean_text is None and found[901].clean_text == ""


def test_the_limit_for_common_lines_does_not_rise_with_the_host(spark):
    footer = "All rights reserved by the owners of this site and its partners"
    texts = [f"{prose(i, 12)}\n{footer}" if i < 10 else prose(i, 12) for i in range(400)] + [f"few words\n{footer}"]
    found = {r.doc_id: r for r in line_rules.judge_lines(odd_docs(spark, texts).where("doc_id < 900"), host="source").collect()}
    assert found[3].clean_text == prose(3, 12) and found[3].kept and found[400].clean_text == "few words" and not found[400].kept


def test_licence_templates_need_their_mandatory_wording(spark):
    texts = [
        "Licensed under the terms of the GNU General Public License, version 3.", "Licensed under the GNU General Public License", "Released under the MIT License. MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software (the thing) to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(odd_docs(spark, texts)).where("doc_id is not null").collect()}
    assert [found[i].labels for i in (0, 1, 2, 3, 900)] == ["gpl,gpl-3.0", "gpl", "mit,mit-notice", "mit-text", ""]
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (2, 3, 5) and found[901].first_word is None


def test_complete_licences_are_told_apart_and_altered_ones_left_out(spark):
    def written(markup):  # optional words kept, and a made-up name for the replaceable ones
        return re.sub(r"<<var \d+>>", "Example “Works” Ltd", re.sub(r"<</?optional>>", " ", markup))

    whole = {label: written(markup) for label, markup in licenses.LICENCES.items()}
    altered = [text.replace("software", "program", 1) if i % 2 else re.sub(r"\w+\W*$", "", text) for i, text in enumerate(whole.values())]
    shorter = re.sub(r"<<optional>>.*?<</optional>>", "", licenses.LICENCES["bsd-3-clause"], flags=re.S)
    docs = spark.createDataFrame(list(enumerate([*whole.values(), *altered, "x " + written(shorter) + " y"])), "doc_id long, text string")
    found = [set(r.labels.split(",")) & set(whole) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [{label} for label in whole] + [set()] * len(altered) + [{"bsd-3-clause"}]


def test_licence_scan_matches_brute_force(docs, spark):
    phrases = {tuple(phrase.split()): label for phrase, label in licenses.PHRASES.items()}
    texts = ["MIT license " * 50_000, "mit mit license, Apache\tLicense", "émit license", "general public\n\nLICENSE"]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(10_000 + i, x) for i, x in enumerate(texts)], "doc_id long, text string"))
    assert licenses.scan_licenses(every.where("false")).count() == 0
    expected = []
    for r in every.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        expected.append((r.doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places}))))
    got = [tuple(r)[:6] for r in licenses.scan_licenses(every).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_places_every_piece_once(docs):
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)
    packed = packing.pack(pieces).toPandas()
    assert len(packed) == pieces.count() and packed.groupby("sequence_id").length.sum().max() <= 4096
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert packed[packed.doc_id == 900].length.tolist() == [1]
    # The ids that are joined back belong to their piece.
    assert [zlib.crc32(x) for x in packed.ids] == packed.ids_crc32.tolist() and list(packed.columns[:-2]) == pieces.columns


def test_best_two_fit_uses_no_more_bins_than_first_fit():
    for most in (100, 40):
        lengths = [random.Random(i).randint(1, most) for i in range(2000)]
        bins, gaps = packing.best_two_fit(lengths, 100), []
        assert sorted(i for own in bins for i in own) == list(range(2000)) and all(sum(lengths[i] for i in own) <= 100 for own in bins)
        for n in sorted(lengths, reverse=True):
            at = next((k for k, gap in enumerate(gaps) if gap >= n), None)
            if at is None:
                gaps.append(100 - n)
            else:
                gaps[at] -= n
        assert len(bins) <= len(gaps)


def test_cached_tokens_equal_plain_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.CachedTokenizer(path)
    texts = ["It's. I'M! x|| (a) <|ENDOFTEXT|> <|endoftext|>.", "Τέλος ΟΔΟΣ é́ don't\r\n12345", "", None]
    plain = tokenizer._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(texts)] == [x.ids for x in plain]


@pytest.mark.parametrize("cached", [50, 1 << 19])
def test_letters_of_all_scripts_leave_the_ids_of_other_words_alone(cached):
    """A letter that the tokenizer takes for two words, or none, must not shift the words beside it."""
    tokenizer = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cached)
    letters = [chr(c) for c in range(128, 0x1F000) if chr(c).isalpha()]
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 4))) + draw.choice(("", ",", "...")) for _ in range(60)) for _ in range(1500)]
    texts += ["İ", "İstanbul İ, İİ."] + [prose(i, 80) for i in range(100)] + ["Ünlü İzmir şehri " + prose(1, 50)]
    for _ in range(2):  # with an empty cache, then with what it kept
        draw.shuffle(texts)
        for at in range(0, len(texts), 200):
            part = texts[at : at + 200]
            plain = [x.ids for x in tokenizer._tokenizer.encode_batch(part, add_special_tokens=False)]
            assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(part)] == plain


def test_toxicity_folds_letters_and_excuses_phrases(spark):
    texts = [(prose(i, 60) + (" worthless" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    lexicon = toxicity.learn(texts)
    odd = odd_docs(spark, ["you w0rthlеss thing", "a nice thing", "W-O-R-T-H"])
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, lexicon).collect()}
    assert found[0] > 0.5 > max(found[1], found[2], found[900], found[903])
    plain = toxicity.fold("you worthless thing")
    for disguised in ("YOU ＷＯＲＴＨＬＥＳＳ THING", "you WОRТHLЕSS thing", "you wor\u200bthless thing", "you ｗ０rthless thing"):
        assert toxicity.fold(disguised) == plain
    excused = toxicity.Lexicon(lexicon.weights, lexicon.slope, lexicon.intercept, ("worthless coupon",))
    assert toxicity.density(excused.automaton(), "a worthless coupon") == 0 < toxicity.density(excused.automaton(), "a worthless man")


def test_lines_are_judged_alike_without_broadcasts(docs, monkeypatch):
    judged = lambda: sorted(map(repr, line_rules.judge_lines(docs, host="source", least=2).collect()))
    broadcast = judged()
    monkeypatch.setattr(line_rules, "_BROADCAST_BYTES", 0)
    assert judged() == broadcast


def test_quality_votes_on_held_out_texts(spark):
    def text(i):
        return prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")

    model = quality_neighbours.learn([(text(i), i % 2) for i in range(200)])
    docs = odd_docs(spark, [text(i) for i in range(1000, 1040)])
    found = {r.doc_id: r.score for r in quality_neighbours.score_quality(docs, model).collect()}
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(40)) and 0 <= found[900] == found[901] <= 1
    assert quality_neighbours.keep_from(docs, model, 0.5).where("doc_id < 40").count() == 20


def test_url_rules_come_before_the_trees(spark):
    urls = [f"https://www.{WORDS[i % 30]}{'-win' if i % 4 == 0 else ''}.example.com/en/{i}?a=1" for i in range(200)]
    known = spark.createDataFrame([(u, int("-win" in u)) for u in urls], "url string, label int")
    rules = (("com", "/", "block"), ("example.com", "/en/", "allow"))
    odd = ["http://A.Example.com/en/x", "http://notexample.com/en/", "http://example.com", "https://www.mopel-win.example.org/en/1?a=1", "no scheme", None]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(odd)], "page_id int, url string, host string")
    found = [tuple(r) for r in url_filter.judge_urls(rows, rules, url_filter.train_url_classifier(known)).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert found[0] == ("a.example.com", "/en/x", "example.com/en/", "allow") and found[1] == ("notexample.com", "/en/", "com/", "block")
    assert found[2][:3] == ("example.com", "", None) and found[3][2:] == (None, "block") and found[4][:2] == found[5][:2] == ("", "")


def test_suffix_rates_come_from_all_labelled_urls(spark):
    known = spark.range(3000).select(F.concat(F.lit("http://a.s"), F.col("id") % 300, F.lit("/"), "id").alias("url"), (F.col("id") % 300 >= 150).cast("int").alias("label"))
    model = url_filter.train_url_classifier(known, rows=100)
    rates = {r.suffix: r.rate for r in model.suffixes.collect()}
    assert rates == {f"s{i}": 0.75 if i >= 150 else 0.25 for i in range(300)}
    assert model.score(url_filter.lexical_features(known)).where((F.col("unwanted") > 0.5) == (F.col("label") == 1)).count() == 3000


def test_empty_tables_stay_empty(spark, docs):
    empty, benchmark = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert phrase_dedup.remove_repeated_passages(empty).count() == 0
    assert simhash_dedup.simhash_components(empty).count() == 0
    assert decontaminate.find_leaks(docs, benchmark).count() == 0
    assert line_rules.judge_lines(empty, host="source").count() == 0
    assert packing.pack(packing.tokenized_pieces(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.learn_from_tables(docs, labels)).count() == docs.count()
    assert quality_neighbours.score_quality(docs, quality_neighbours.learn_from_tables(docs, labels)).count() == docs.count()
