"""Jobs on whole texts against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from re import _parser

from gaintree.llm.license_scan import BASE_PHRASES, gates, scan_licenses
from gaintree.llm.license_rules import rules
from gaintree.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gaintree.llm.quality_rules import judge_documents
from gaintree.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages
from gaintree.llm.source_mix import mix_sources, mixed_documents

from .texts import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def texts_of(df) -> dict[int, str | None]:
    return {row.doc_id: row.text for row in df.select("doc_id", "text").collect()}


def test_repeated_passages_match_a_scan_of_all_strings(spark):
    docs = documents(spark)
    seen, expected = set(), {}
    for doc, text in sorted(texts_of(docs).items()):
        data = (text or "").encode()
        own = {data[i:i + 50] for i in range(len(data) - 49)}
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if data[i:i + 50] in seen:
                gone[i:i + 50] = [True] * 50
        seen |= own
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = {row[0]: tuple(row[1:5]) for row in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(row[1] for row in expected.values()) > 0
    left = drop_repeated_passages(docs)
    assert left.columns == docs.columns and left.where("kept = 'y'").count() == left.count()
    assert remove_repeated_passages(empty(spark)).count() == 0


def test_near_duplicates_match_comparison_of_all_pairs(spark):
    docs, sets = documents(spark, 2), {}
    for doc, text in sorted(texts_of(docs).items()):
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[c] == c for c in component.values()):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {d: (len(sets[d]), component[d], component[d] == d) for d in sets}
    assert len(set(component.values())) < len(sets)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(component.values()))
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = documents(spark)
    rows = mix_sources(docs).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in mix_sources(docs.repartition(5)).collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes = {d: len(WORD.findall(t or "")) for d, t in texts_of(docs).items()}
    taken, target = {}, {}
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mix_sources(empty(spark)).count() == 0


def test_quality_counts_match_plain_python(spark):
    docs = documents(spark).union(spark.createDataFrame(
        [(1000, "x y z x y z x y z x y z\na b\na b\n\n# $", None, None, None, None, None)], documents(spark).schema))
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 0), (4, 1, 0), (None, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    for row in judge_documents(docs, labels).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        # too few labels to prove any cutoff, so only the base rule rejects
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) != row.kept
    assert judge_documents(empty(spark), labels).count() == 0


def test_licenses(spark):
    made = ["MIT License mit license; GNU General\nPublic License v3. Apache-License", None, " -- ",
            "Licensed under CC BY-NC 4.0.", "permission", "All rights reserved. " * 3]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")
    rows = [tuple(r) for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert rows[0][:7] == (0, 11, 4, 0, 9, "apache,gpl,mit", "apache,gpl,mit")
    assert rows[1] == (1, 0, 0, None, None, "", "", 0.0) and rows[2][1:] == rows[1][1:]
    assert [r[6] for r in rows[3:]] == ["cc-by-nc", "", "all-rights-reserved"]
    found = [f" {keyword}" for _, keyword, _, _ in rules()] + list(BASE_PHRASES.values())
    assert all(any(g in keyword for g in gates(found)) for keyword in found)


def examples(expression) -> list[str]:
    """Texts a parsed expression matches: all alternatives, each repeat at its least and once more."""
    found = [""]
    for kind, value in expression:
        match str(kind):
            case "LITERAL":
                own = [chr(value)]
            case "NOT_LITERAL":
                own = ["x"]
            case "IN":
                own = [chr(c) for k, v in value for c in ([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1))]
            case "BRANCH":
                own = [text for branch in value[1] for text in examples(branch)]
            case "SUBPATTERN":
                own = examples(value[-1])
            case "MAX_REPEAT":
                least, most, body = value
                own = [text * n for text in examples(body) for n in {least, min(least + 1, most)}]
        found = [a + b for a in found for b in own]
    return found


def test_every_match_of_a_license_rule_holds_its_keyword():
    for _, keyword, _, pattern in rules():
        for text in examples(_parser.parse(pattern)):
            assert re.fullmatch(pattern, text) and f" {keyword}" in f" {text} ", (keyword, text)


def test_licenses_named_by_any_alternative(spark):
    # sentences made up for the test
    made = {"It must not be reproduced without permission.": ("no-redistribution", 1.0),
            "Released under the same terms as Perl.": ("artistic", 1.0), "Licensed under the EUPL.": ("eupl", 1.0),
            "Licensed under the BigOpen RAIL-M license": ("openrail", 1.0), "Llama 2 license": ("llama", 2 / 3),
            "zlib/libpng license": ("zlib", 2 / 3), "The Apache Software License": ("apache", 2 / 3)}
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")
    assert [(r.labels, r.score) for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(made.values())


def test_rows_that_repeat_an_id_are_one_document(spark):
    """Every filtering step gives what it gives for the same rows without repeats."""
    once = spark.createDataFrame(
        [(i, " ".join(f"w{i}x{k}" for k in range(20 + i)), "a" if i % 2 else None) for i in range(9)],
        "doc_id long, text string, source string")
    twice = once.union(once.where("doc_id < 4")).union(once.where("doc_id = 2"))
    for step in (drop_near_duplicates, drop_repeated_passages, mixed_documents):
        assert sorted(map(str, step(twice).collect())) == sorted(map(str, step(once).collect()))
    other = twice.union(spark.createDataFrame([(3, None, "b")], once.schema))
    assert drop_near_duplicates(other).groupBy("doc_id").count().where("count > 1").count() == 0
