"""Text operators against plain versions over small tables with odd rows.  All texts are made up."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import near_duplicates, repeated_text
from marketlens.llm.components import connected_components
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.personal_data import replace_personal_data
from marketlens.llm.quality import learn_quality, score_quality
from marketlens.llm.quotations import link_quotations
from marketlens.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, source string, _key string, size string"


def words(random, n):
    return ["".join(random.choice(list("aeioustrn"), 5)) for _ in range(n)]


def odd_texts():
    """Copies, near copies, shared passages, one long text, white space, accents, nulls and empties."""
    random = np.random.default_rng(3)
    base = words(random, 120)
    shared = " ".join(words(random, 30))
    texts = [None, "", " \n\t", "one", "One", "ünï çödé " * 30, " ".join(words(random, 30_000))]
    texts += [" ".join(base)] * 6
    for changes in (1, 2, 4, 8, 16):
        for _ in range(4):
            copy = list(base)
            for at in random.integers(0, 120, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(words(random, 20)) + "\n" + shared + " " + " ".join(words(random, 20)) for _ in range(8)]
    return list(enumerate(texts))


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in rows], SCHEMA)


def removed_plainly(rows):
    length, first = repeated_text.LENGTH, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for at in range(len(data[i]) - length + 1):
            first.setdefault(data[i][at : at + length], i)
    kept = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        kept[i] = bytes(b for b, g in zip(text, gone) if not g)
    return kept


@pytest.mark.parametrize("bucket", [repeated_text.BUCKET, 5_000])
def test_repeats_go_to_the_byte(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeated_text, "BUCKET", bucket)
    rows = odd_texts()
    found = {r["doc_id"]: r for r in remove_repeats(table(spark, rows)).collect()}
    assert {i: bytes(r["kept"]) for i, r in found.items()} == removed_plainly(rows)
    for r in found.values():
        assert r["n_bytes"] - len(r["kept"]) == sum(s["stop"] - s["start"] for s in r["removed"])


def groups_plainly(rows, size, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        spans = range(max(1, len(found) - size + 1)) if found else ()
        sets[i] = {tuple(found[at : at + size]) for at in spans}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    rows = odd_texts()
    found = near_duplicate_groups(table(spark, rows), size, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_plainly(rows, size, percent)


def test_pairs_of_a_crowded_band_do_not_depend_on_blocks(spark, monkeypatch):
    common = " ".join(words(np.random.default_rng(4), 200))
    docs = table(spark, [(i, f"{common} last{i}") for i in range(20)])
    rest = near_duplicates.signatures(docs, 5).withColumn("component", F.col("doc_id"))
    rest = rest.withColumn("band", F.explode("bands"))
    for block in (3, 1024):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates._all_apart(rest, 0.7, 80).collect()
        # One pair less than texts joins them all; the number doesn't grow with its square.
        assert len(found) == 19
        assert len({tuple(sorted(r)) for r in found}) == 19
        joined = connected_components(spark.createDataFrame(found, "a long, b long")).collect()
        assert {r["id"]: r["component"] for r in joined} == dict.fromkeys(range(20), 0)


@pytest.mark.parametrize("block", [300, 1 << 18])
def test_texts_near_the_threshold_are_compared_in_full(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", 4 * block)
    random = np.random.default_rng(8)
    common = words(random, 100)
    rows = []
    for i in range(40):
        text = list(common)
        for at in random.integers(0, 100, 3):
            text[at] = f"new{random.integers(9)}"
        rows.append((i, " ".join(text)))
    docs = table(spark, rows)
    rest = near_duplicates.signatures(docs, 3).withColumn("component", F.col("doc_id"))
    near = spark.createDataFrame([(i, 0) for i in range(40)], "id long, component long")
    found = near_duplicates._links_between(rest, near, docs, 3, 85).collect()
    groups = {i: group for i, (_, group, _) in groups_plainly(rows, 3, 85).items()}
    assert 1 < len(set(groups.values())) < 40
    joined = connected_components(spark.createDataFrame(found, "a long, b long")).collect()
    assert {i: i for i in range(40)} | {r["id"]: r["component"] for r in joined} == groups


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    ring = [(200, 201), (201, 202), (202, 200), (202, 202)]
    found = connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)
    }


def test_surrogates_keep_form_and_stay_distinct(spark):
    # All personal data below is made up.
    people = [f"a{i}@mail.example" for i in range(200)] + [f"{c}@b.example" for c in "abcdefghijklmnop"]
    rows = [(i, f"Write to {p}, or {p}.") for i, p in enumerate(people)]
    rows += [(900, "Mrs Anna Lopez and Mr. Paul Lopez, +1 (415) 555-0100, 10.1.2.3, CC BY 4.0."), (901, None), (902, "")]
    found = {r["doc_id"]: r for r in replace_personal_data(table(spark, rows), "key").collect()}
    new = []
    for i, person in enumerate(people):
        first, second = re.fullmatch(r"Write to (\S+@\S+), or (\S+@\S+)\.", found[i]["text"]).groups()
        assert first == second != person
        new.append(first)
    assert len(set(new)) == len(people) and not set(new) & set(people)
    named = re.fullmatch(
        r"Mrs (\w+) (\w+) and Mr\. (\w+) (\w+), \+1 \(\d{3}\) \d{3}-\d{4}, \d+\.\d+\.\d+\.\d+, CC BY 4\.0\.",
        found[900]["text"],
    )
    assert named[2] == named[4] != "Lopez" and named[1] in "Clara Emma Julia Laura Maria Nora Sofia"
    assert found[901]["text"] is None and found[902]["text"] == "" and found[902]["n_replaced"] == 0
    again = {r["doc_id"]: r["text"] for r in replace_personal_data(table(spark, rows), "key").collect()}
    assert again == {i: r["text"] for i, r in found.items()}


def test_many_forms_of_personal_data_are_found(spark):
    # All personal data below is made up.
    private = [
        "(415) 555-0100", "415-555-0100", "415.555.0100", "+44 20 7946 0958", "+14155550100", "+33 1 23 45 67 89",
        "020 7946 0958", "3782 822463 10005", "378282246310005", "4111-1111-1111-1111", "2001:db8:0:1:1:2:3:4",
        "fe80::1ff:fe23:4567", "::ffff:10.1.2.3",
    ]
    secrets = ["password: hunter2", "Password = 'x7$kLm'", "password:Winter", "passwd=abc123"]
    plain = "At 12:30:45 on 2024-01-15, std::sort took 1,234,567 of 1700000000000 steps; see 4.0.1 (2015) and Face::add."
    rows = [(i, f"It is {p}, as said.") for i, p in enumerate(private)]
    rows += [(100 + i, f"Use {p} here") for i, p in enumerate(secrets)] + [(200, plain)]
    rows += [(None, "Write to nobody@mail.example")]
    rows += [(300, "+1 (415) 555-0100 10.1.2.3"), (301, "+49 30 123456 10.1.2.3")]
    found = {r["doc_id"]: r for r in replace_personal_data(table(spark, rows), "key").collect()}
    for i, value in enumerate(private):
        new = re.fullmatch("It is (.+), as said[.]", found[i]["text"])[1]
        assert new != value and found[i]["n_replaced"] == 1, value
    for i, value in enumerate(secrets):
        assert re.split("[ =:']+", value)[1] not in found[100 + i]["text"], value
    assert found[None]["n_replaced"] == 1 and "nobody" not in found[None]["text"]
    assert found[300]["n_replaced"] == found[301]["n_replaced"] == 2
    assert found[200]["text"] == plain and found[200]["n_replaced"] == 0


def test_marked_secrets_and_records_are_found(spark):
    # All personal data and secrets below are made up.
    private = [
        "ghp_" + "a1B2" * 9, "sk-" + "Zx9" * 10, "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "00:1a:2B:3c:4d:5e",
        "passport number X1234567", "born 1985-03-12", "born on 12.03.1985", "12 Baker Street",
    ]
    names = ["Priya Raman lives in Pune", "My name is Wei Zhang.", "Tomasz Nowak, aged 41, won", "Ines Costa was born here"]
    plain = "New York and Los Angeles grew in 1985-03-12; AB12 units, 12 Angry Men, The High Court said no. I am Happy."
    rows = list(enumerate([*private, *names, plain]))
    found = [r["text"] for r in sorted(replace_personal_data(table(spark, rows), "key").collect(), key=lambda r: r["doc_id"])]
    for (_, old), new in zip(rows[: len(private)], found):
        assert new.split()[-1 if "Street" not in old else 0] != old.split()[-1 if "Street" not in old else 0], new
        assert len(new) == len(old) and re.sub(r"\w", "", new) == re.sub(r"\w", "", old), new
    assert found[0].startswith("ghp_") and found[2].startswith("DE") and found[8].endswith(" Street")
    assert 1 <= int(found[6][10:12]) <= 12 and 1 <= int(found[7][8:10]) <= 12
    for part, new in zip(["Priya|Raman", "Wei|Zhang", "Tomasz|Nowak", "Ines|Costa"], found[len(private):]):
        assert not re.search(part, new), new
    assert found[-1] == plain


def test_whole_names_are_replaced_wherever_they_stand(spark):
    # All names below are made up.
    rows = [
        (1, "Mr. Paul Smith came. Smith said that Smith's car is red."), (2, "Mr. McDonald and Dr. Weber-Stone left."),
        (3, "Then Anna Maria Keller spoke; Keller was right."), (4, "Mrs Emma J. van Houten The Hague"),
        (5, "Smith is a common name."),
    ]
    found = {r["doc_id"]: r["text"] for r in replace_personal_data(table(spark, rows), "key").collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) came\. (\w+) said that (\w+)'s car is red\.", found[1])
    assert first[1] != "Paul" and first[2] == first[3] == first[4] != "Smith"
    for i, names in {2: "McDonald Donald Weber Stone", 3: "Anna Keller", 4: "Emma Houten"}.items():
        assert not [n for n in names.split() if n in found[i]], found[i]
    assert found[4].endswith(" The Hague") and found[5] == rows[4][1]


def test_quality_on_held_out_texts(spark):
    random = np.random.default_rng(5)
    rows = [(i, " ".join(words(random, 60)) + "." if i % 4 else "$$ ## " * 40 + "BUY " * 20) for i in range(600)]
    docs = table(spark, [*rows, (1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 2)] + [(5000, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i, _ in rows]) > 0.97
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())


def test_conversations_come_back_without_quotes(spark):
    rows = [
        (1, "Hello there"), (2, "Hi\nOn Monday A wrote:\n> hello   there"), (3, "Fine\n> Hi\n>> Hello there"),
        (4, "Other"), (5, "Hi\n> Other"), (6, "Yes\n> Hi\n>> Other"), (7, "> never written"), (8, None), (9, ""),
    ]
    found = {r["message_id"]: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r["reply_to"] for i, r in found.items() if r["reply_to"]} == {2: 1, 3: 2, 5: 4, 6: 5}
    assert {i: (r["conversation_id"], r["depth"]) for i, r in found.items()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (4, 1), 6: (4, 2), 7: (7, 0), 8: (8, 0), 9: (9, 0)
    }
    assert found[3]["text"] == "Fine" and found[2]["text"] == "Hi"


def test_replies_to_a_common_text_go_to_the_latest_before_them(spark):
    # Made-up messages: many conversations start with the same words, far and near.
    rows = []
    for i in range(0, 3000, 10):
        rows += [(i, "Hello")] + [(i + 7, f"Hi {i}\n> Hello")] * (i % 20 > 0)
    rows += [(5000, "Last\n> Hello"), (5001, "Echo\n> Echo")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in found if r["reply_to"] is not None} == {
        **{i + 7: i for i in range(10, 3000, 20)}, 5000: 2990
    }


def test_parts_and_deeper_levels_of_quotes_are_found(spark):
    # Made-up messages.
    rows = [
        (1, "First point\nwith two lines\n\nSecond point\nThanks"), (2, "Another topic\nThanks"),
        (3, "One paragraph\n> first point with\n> two lines"), (4, "> First point\nYes\n> Second point\nNo\n> Thanks"),
        (5, "Both\n> Another topic\n\n> Second point"), (6, "Lost\n> never written\n>> unknown\n>>> Another topic"),
        (10, "A"), (11, "B"), (12, "Hi\n> A"), (13, "Hi\n> B"), (14, "Ok\n> Hi\n>> A"), (15, "Ok\n> Hi\n>> B"),
        (16, "Deep\n> Ok\n>> Hi\n>>> A"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in found if r["reply_to"]} == {
        3: 1, 4: 1, 5: 2, 6: 2, 12: 10, 13: 11, 14: 12, 15: 13, 16: 14
    }


@pytest.mark.parametrize("operator", [
    remove_repeats, near_duplicate_groups, lambda d: replace_personal_data(d, "key"),
    lambda d: score_quality(d, learn_quality(d, d.selectExpr("doc_id", "1 AS quality"))),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).collect() == []
