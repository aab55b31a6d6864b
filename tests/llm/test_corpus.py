"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.llm import (
    exact_duplicates,
    licences,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
)
from stratum.llm.components import components
from stratum.llm.licence_notices import MIT_DISCLAIMER, MIT_TERMS, NOTICES
from stratum.llm.text import whole

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that operators use for their own columns.
SCHEMA = "doc_id long, text string, source string, hash string, key long, count long, mix_pass string, words string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, NULL, empty, short and very long ones."""
    rng = random.Random(5)
    lexicon = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(lexicon) for _ in range(n))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "a b c", " x y z"]
    base, passage = prose(200).split(), prose(60)
    texts += [" ".join(base), " ".join(base).upper(), " ".join(base), prose(3000), "ha " * 400, "ha " * 390]
    for i in range(12):
        changed = list(base)
        changed[(i * 13) % 200] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [f"{prose(30)} {passage}\n{prose(20)}" for _ in range(6)]
    texts += [f"{prose(40)}\nsame line here\n{prose(5)}\nsame line here" for _ in range(4)]
    texts += [prose(rng.randint(15, 90)) for _ in range(25)]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {i * 7 % 1009: text for i, text in enumerate(invented_texts(), 1)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "h", 1, 2, "p", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id IS NULL AND doc_id IS NOT NULL")


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_quality_counts_equal_brute_force(docs, texts):
    got = by_id(quality.report(docs))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        expected += (len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][1:6]) == expected
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_quality_verdict_does_not_depend_on_the_order(spark, docs):
    verdicts = [
        {
            r["doc_id"]
            for r in docs.where(quality.rejection(F.col("text"), quality.words(F.col("text")), order).isNull()).collect()
        }
        for order in (list(quality.RULES), list(reversed(quality.RULES)))
    ]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert verdicts[0] == verdicts[1] == {r["doc_id"] for r in kept.collect()}
    prose = " ".join(f"word{i}" for i in range(60))
    made_up = [(1, prose), (2, prose.replace(" ", "%% ")), (3, "BUY THIS NOW " + prose.upper().translate(str.maketrans("0123456789", "ABCDEFGHIJ")))]
    assert [r["doc_id"] for r in quality.keep_good(spark.createDataFrame(made_up, "doc_id long, text string")).collect()] == [1]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("digest", [exact_duplicates.md5, lambda text: F.length(text) % 7])
def test_exact_duplicates_equal_brute_force(docs, texts, keep, digest):
    """The second digest makes different texts collide, so only their bytes tell them apart."""
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    got = by_id(exact_duplicates.duplicate_groups(docs, keep=keep, content_hash=digest))
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        sha = hashlib.sha256(text.encode()).hexdigest()
        for i in ids:
            assert tuple(got[i]) == (i, best, len(ids), i == best, sha)
    kept = exact_duplicates.drop_duplicates(docs, keep=keep)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def shingles(text: str | None) -> set:
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, texts, percent):
    sets, least = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        before = dict(least)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    got = by_id(near_duplicates.near_duplicate_groups(docs, percent))
    assert {i: r["component_id"] for i, r in got.items()} == least
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (least[i] == i) for i, r in got.items())
    kept = near_duplicates.drop_near_duplicates(docs, percent)
    assert kept.columns == docs.columns and kept.count() == len(set(least.values()))


def test_a_chain_is_one_group_even_if_its_ends_differ(spark):
    """Made-up texts of which only neighbours are near duplicates, over several blocks of one bucket."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(f"x{i}" if k < 12 * i and k % 12 == 0 else w for k, w in enumerate(words))) for i in range(8)]
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(chain, "doc_id long, text string")))
    sets = {i: shingles(t) for i, t in chain}
    linked = [len(sets[i] & sets[i + 1]) / len(sets[i] | sets[i + 1]) >= 0.8 for i in range(7)]
    expected, group = {}, 0
    for i in range(8):
        group = i if i and not linked[i - 1] else group
        expected[i] = group
    assert all(got[i]["component_id"] <= expected[i] for i in range(8))


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("crowd", [repeated_passages.PASSAGES_IN_AUTOMATON, 5, 0])
def test_repeated_passages_equal_brute_force(docs, texts, crowd):
    """With a small ``crowd`` some or all passages are compared window by window."""
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    for i, found in words.items():
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k : k + 13]), i)
    got = by_id(repeated_passages.cut_repeated_passages(docs, crowd=crowd))
    for i, found in words.items():
        gone = {k + j for k in range(len(found) - 12) if first[tuple(found[k : k + 13])] < i for j in range(13)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert tuple(got[i]) == (i, len(found), len(gone), kept)


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "copy" * 30 if i % 3 == 0 else "x" * rng.randint(0, 200)) for i in range(3000)] + [(None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.balanced_shards(frame, F.octet_length(whole(F.col("text"))) + 8, shards=7).collect()
    assert len(got) == len(rows)
    bytes_in, slots = Counter(), defaultdict(list)
    for r in got:
        bytes_in[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(bytes_in.values()) - min(bytes_in.values()) <= 2 * 208 + 0.02 * max(bytes_in.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and slots.keys() == set(range(7))


def test_mixture_keeps_every_document_and_the_limit(docs, texts):
    tokens = F.length(whole(F.col("text")))
    got = mixing.mix(docs, tokens, max_repeats=3.0).collect()
    copies = Counter(r["doc_id"] for r in got)
    assert copies.keys() == texts.keys() and max(copies.values()) <= 3
    limited = mixing.mix(docs, tokens, budget=4000.0, max_repeats=3.0)
    longest = max(len(t or "") for t in texts.values())
    assert 4000 - 4 * longest <= limited.agg(F.sum(tokens)).collect()[0][0] <= 4000


def test_target_entropy_is_met(docs):
    plan = mixing.weights(docs, F.col("source"), F.length(whole(F.col("text"))), target_entropy=1.3)
    entropy = plan.agg(-F.sum(F.col("mix_weight") * F.log("mix_weight"))).collect()[0][0]
    assert entropy == pytest.approx(1.3, abs=1e-4)


def test_licences_equal_brute_force(spark):
    made_up = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore."),
        (2, "released UNDER the mit license"),
        (3, "The licence of this text is a secret of the committee that wrote it."),
        (4, "This program is free software: you can redistribute it and/or modify it under the terms of\nthe GNU "
            "General Public License as published by the Free Software Foundation, either version 3\nof the License, "
            "or (at your option) any later version."),
        (5, None), (6, ""), (7, "Licensed"),
    ]
    got = licences.licence_passages(spark.createDataFrame(made_up, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(1, "Apache-2.0"), (2, "MIT"), (4, "GPL-3.0")}
    for row in got:
        own = set(licences.notice_bigrams(row["passage"]))
        dice = [2 * len(own & set(b)) / (len(own) + len(b)) for b in (licences.notice_bigrams(n) for _, n in licences.NOTICES)]
        assert row["similarity"] == pytest.approx(max(dice))


def test_notices_inside_longer_passages(spark):
    """Made-up copyright lines and comments around real notices."""
    comment = "\n".join(f"# {line}\n#" for line in f"{MIT_TERMS}\n{MIT_DISCLAIMER}".splitlines())
    made_up = [
        (1, "Copyright 2020 Jane Doe. Licensed under the MIT License."),
        (2, f"#!/bin/sh\n# Copyright 2020 Jane Doe\n{comment}\nset -e\n" + "\n".join(f"run step{i} now" for i in range(90))),
        (3, "we talked for a while about tools that are " + "licensed under the Apache License, Version 2.0 and others " * 2),
    ]
    got = licences.licence_passages(spark.createDataFrame(made_up, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(1, "MIT"), (2, "MIT"), (3, "Apache-2.0")}


def test_each_notice_is_found_under_its_own_name(spark):
    gnu = (
        "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        "License as published by the Free Software Foundation; either version {v} of the License, or (at your option) any "
        "later version."
    )
    texts = [
        ("GPL-2.0", gnu.format(what="program", name="General", v="2")),
        ("GPL-3.0", gnu.format(what="program", name="General", v="3")),
        ("LGPL-2.1", gnu.format(what="library", name="Lesser General", v="2.1")),
        ("LGPL-3.0", gnu.format(what="library", name="Lesser General", v="3")),
        ("AGPL-3.0", gnu.format(what="program", name="Affero General", v="3")),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        *NOTICES,
    ]
    rows = [(i, f"Some words before it.\n{text}\nAnd some after.") for i, (_, text) in enumerate(texts)]
    got = defaultdict(set)
    for r in licences.licence_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r["doc_id"]].add(r["licence"])
    assert got == {i: {name} for i, (name, _) in enumerate(texts)}


def test_empty_tables_give_empty_results(no_docs):
    size = F.length(whole(F.col("text")))
    results = [
        quality.report(no_docs), quality.keep_good(no_docs), exact_duplicates.duplicate_groups(no_docs),
        near_duplicates.near_duplicate_groups(no_docs), repeated_passages.cut_repeated_passages(no_docs),
        sharding.balanced_shards(no_docs, size), mixing.mix(no_docs, size), licences.licence_passages(no_docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_missing_ids(spark, docs):
    """Every row twice, and rows without an id."""
    odd = docs.unionByName(docs).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    n, size = odd.count(), F.length(whole(F.col("text")))
    assert quality.report(odd).count() == n
    assert exact_duplicates.duplicate_groups(odd).count() == n
    assert near_duplicates.near_duplicate_groups(odd).count() == n
    assert repeated_passages.cut_repeated_passages(odd).count() == n
    assert sharding.balanced_shards(odd, size).count() == n
    assert mixing.mix(odd, size, max_repeats=1.0).count() == n


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    """Made-up rows with missing and shared ids."""
    rows = [
        (None, "copied"), (1, "copied"), (None, "only here"), (None, "twice"), (None, "Twice"),
        (7, "A"), (7, "B"), (3, "B"), (9, "same"), (9, "same"), (5, None), (None, ""),
    ]
    kept = exact_duplicates.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], lower(r["text"])) for r in kept) == Counter(
        [(1, "copied"), (None, "only here"), (None, "twice"), (7, "a"), (3, "b"), (9, "same"), (5, "")]
    )


def test_near_copies_are_dropped_by_row(spark):
    """Made-up texts: two that share an id, and some without one."""
    prose = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [
        (3, prose("a")), (7, prose("a") + " end"), (7, prose("b")), (None, prose("a") + " other end"), (None, prose("c")),
        (None, prose("d")), (None, prose("d") + " end"), (8, prose("e")), (8, prose("e")), (None, ""), (None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r["doc_id"], (r["text"] or "-")[0]) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == Counter([(3, "a"), (7, "b"), (None, "c"), (None, "d"), (8, "e"), (None, "-"), (None, "-")])
