"""Byte tokens, fill-in-the-middle texts and the tree of conversations against direct versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gaintree.llm import byte_tokens as bt
from gaintree.llm import fill_in_middle as fim
from gaintree.llm.conversation_trie import BLOCK, prefix_trie
from gaintree.llm.word_automaton import WordAutomaton, compile_words

from .texts import documents, empty

# made-up pieces of odd text: marks, rare spaces, unassigned letters, control characters
ODD = ["the", " of", "\n", "  ", "\t", "été", " ", " ", "　", "<|endoftext|>", "'s", "123", "!", "...",
       "\x1c", "\x85", "漢字", "😀", "aaaa", "֋", "\r\n", "\x00", "\xad", "<P>", "<|"]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bt.VOCABULARY)


def odd_texts(rows: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(rows)]


def test_automaton_finds_its_words_alone(tmp_path):
    rng = random.Random(2)
    words = {"".join(rng.choices("abc", k=rng.randint(0, 7))).encode(): [i, i + 1][:i % 3] for i in range(900)}
    path = tmp_path / "words"
    path.write_bytes(compile_words(words))
    automaton = WordAutomaton(str(path))
    asked = [*words, b"abcd", b"aaaaaaaaaa", b"\xc3\xa9"]
    ends = np.cumsum([0, *map(len, asked)])
    ranks = automaton.ranks(np.frombuffer(b"".join(asked), np.uint8), ends[:-1], ends[1:])
    found = [automaton.values[automaton.ends[r]:automaton.ends[r + 1]].tolist() if r >= 0 else None for r in ranks]
    assert found == [words.get(word) for word in asked]
    # shared endings: far fewer edges than letters
    assert len(automaton.keys) < sum(len(word) + 1 for word in words) / 3


def test_ids_are_those_of_the_vocabulary(vocabulary, tmp_path):
    from tokenizers import Tokenizer

    texts = [*odd_texts(5000), None, "", "z" * 20_000, " " * 3000]
    expected = [code.ids for code in Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False)]
    held = bt.Vocabulary(vocabulary)
    words = {word: held.encode_words([word.decode()])[0].tolist()
             for word in bt.split_words(pa.array(texts[:300]))[0].to_pylist()}
    (tmp_path / "words").write_bytes(compile_words(words))
    for frequent in (None, WordAutomaton(str(tmp_path / "words"))):
        ids, offsets = bt.encode_texts(pa.array(texts), held, frequent)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
        assert bt.decode_ids(ids, offsets, held) == [text or "" for text in texts]


def test_token_jobs_over_documents(spark, vocabulary):
    from tokenizers import Tokenizer

    docs, plain = documents(spark), Tokenizer.from_file(vocabulary)
    expected = {}
    for row in docs.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        expected[row.doc_id] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha((row.text or "").encode()))
    assert {r[0]: tuple(r[1:]) for r in bt.token_digests(docs, vocabulary).collect()} == expected
    encoded = bt.encoded_documents(docs, vocabulary, bt.frequent_words(docs, vocabulary, frequent=20))
    decoded = {r.doc_id: r.text for r in bt.decoded_documents(encoded, vocabulary).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in docs.collect()}
    assert bt.token_digests(docs.union(docs), vocabulary).count() == 2 * len(expected)
    assert bt.token_digests(empty(spark), vocabulary).count() == 0


def arranged(doc: int, text: str, plain_from: int, suffix_first: int) -> tuple[str, int, str]:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = hashlib.sha256(f"7:{doc}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= plain_from:
        return "plain", len(units), text
    if h[3] % 100 < suffix_first:
        return "spm", len(units), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("plain_from,suffix_first", [(100, 50), (60, 100)])
def test_texts_are_rearranged_and_restored(spark, plain_from, suffix_first):
    texts = [*odd_texts(200), None, "\n", "no end", "a\n\nb", "<\nS>", "é\n" * 30_000, "long" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    pieces = fim.arrange_texts(docs, plain_from=plain_from, suffix_first=suffix_first)
    outputs = defaultdict(dict)
    for row in pieces.where("place >= 0").collect():
        outputs[row.doc_id][row.place] = bytes(row.piece)
    found = {r.doc_id: r for r in fim.text_digests(fim.restore_texts(pieces)).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(texts):
        form, n, output = arranged(doc, text or "", plain_from, suffix_first)
        assert b"".join(x for _, x in sorted(outputs[doc].items())).decode() == output
        assert (found[doc].form, found[doc].n) == (form, n)
        assert found[doc].output_sha256 == sha(output.encode())
        assert found[doc].restored_sha256 == sha((text or "").encode())
    assert len({r.form for r in found.values()}) == (3 if suffix_first < 100 else 2)


def test_repeated_rows_are_rearranged_each(spark):
    docs = spark.createDataFrame([(1, "a\nb\n"), (1, "a\nb\n"), (1, "other"), (None, "x\ny"), (2, None)],
                                 "doc_id bigint, text string")
    found = fim.text_digests(fim.restore_texts(fim.arrange_texts(docs))).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(
        sha(t) for t in (b"a\nb\n", b"a\nb\n", b"other", b"x\ny", b""))
    assert fim.text_digests(fim.restore_texts(fim.arrange_texts(empty(spark)))).count() == 0


def direct_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(conv)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
                             sha(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()))
            for n, m in members.items()}


def test_trie_equals_a_direct_one(spark):
    """Made-up turns: few different ones, so that beginnings are shared over several blocks."""
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "a b", "a  b", "c\nd e"]))
                         for _ in range(rng.randint(0, 5))] for c in range(60)}
    start = [("u", f"turn {i}") for i in range(3 * BLOCK)]
    for c in range(60, 90):
        conversations[c] = start[:rng.choice([BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 3 * BLOCK])] + conversations[c - 60]
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, a string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(turns.repartition(4), members).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == direct_trie(conversations)


def test_trie_of_copies_and_of_nothing(spark, monkeypatch):
    """Copies of one conversation reach their digest in several strings."""
    monkeypatch.setattr("gaintree.llm.conversation_trie.ID_BYTES", 50)
    turns = spark.range(300).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'hello there' AS text")
    found = {(r[0], r[1]): tuple(r[2:]) for r in prefix_trie(turns).collect()}
    assert found == direct_trie({c: [("user", "hello there")] for c in range(300)})
    assert prefix_trie(turns.limit(0)).count() == 0
