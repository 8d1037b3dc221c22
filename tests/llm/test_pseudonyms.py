"""Pseudonyms: permutations, kept formats, and restored texts. All values are made up."""

from __future__ import annotations

import random
import time

import pytest

from gridlake.llm.pseudonyms import Permutation, check_digit, pseudonymize, pseudonymize_text

KEY = b"made up for tests"
VALUES = {
    "mail": ["ann.34@mail7.example.com", "Éa.5@box.example.org"],
    "date": ["1987-02-28", "31.12.1999", "01/02/2003", "12/25/1990", "02-28-2011"],
    "address": ["97.51.17.173", "8.8.8.8"],
    "bank": ["GB82WEST12345698765432", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "DE89-3704-0044-0532-0130-00"],
    "social": ["123-45-6789"],
    "key": ["b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"],
    "card": ["4111111111111111", "378282246310005", "4111 1111 1111 1111", "4111-1111-1111-1111", "411111 1111111111"],
    "phone": ["+1 (017) 555-7713", "+49 30 1234567", "020 7946 0958", "(017) 555-7713", "212 555 0187"],
}
UNTOUCHED = ["version 2.0", "CC BY-NC 4.0.", "1999", "300.1.2.3", "12 of 40", "1999 2000 2001 2002", "13/13/1990", "02/30/1990", "",
             "budgets of 2023 2024", "3.14159265358", "0.4111111111111111", "1700000000000", "9780306406157", "978-0-306-40615-7",
             "9807915762804490", "4111111111111112", "4111 1111 1111 1112", "12345678", "1999-2000-2001", "f" * 513]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_numbers_are_permuted(size):
    permute, undo = Permutation(KEY), Permutation(KEY, undo=True)
    images = [permute.number(k, size, "x", lambda n: n != 5) for k in range(size) if k != 5]
    assert sorted(images) == [k for k in range(size) if k != 5]
    assert [undo.number(k, size, "x", lambda n: n != 5) for k in images] == [k for k in range(size) if k != 5]


@pytest.mark.parametrize("kind", VALUES)
def test_values_keep_their_format_and_can_be_restored(kind):
    for value in VALUES[kind]:
        text = f"({value}) and {value}%%% or {value}."
        changed, counts = pseudonymize_text(text, Permutation(KEY))
        assert counts == {kind: 3} and value not in changed
        new = changed[1:changed.index(")" if kind != "phone" else ") and")]
        assert changed == f"({new}) and {new}%%% or {new}."
        assert pseudonymize_text(changed, Permutation(KEY, undo=True))[0] == text


def test_other_texts_stay():
    for text in UNTOUCHED:
        assert pseudonymize_text(text, Permutation(KEY)) == (text, {})


def test_check_digits_stay_valid():
    for k in range(300):
        payload = f"{k * 7919 + 411111111111111}"
        changed, _ = pseudonymize_text(payload + str(check_digit(payload)), Permutation(KEY))
        assert check_digit(changed[:-1]) == int(changed[-1])


def test_groups_are_the_same_value_and_keep_to_themselves():
    change = lambda text: pseudonymize_text(text, Permutation(KEY))[0]
    assert change("4111 1111 1111 1111").replace(" ", "") == change("4111111111111111")
    assert change("GB82 WEST 1234 5698 7654 32").replace(" ", "") == change("GB82WEST12345698765432")
    pick = random.Random(5)
    for _ in range(300):
        payload = f"{pick.randrange(2 * 10**14, 7 * 10**14)}"
        card = payload + str(check_digit(payload))
        card = " ".join(card[k:k + 4] for k in range(0, 16, 4))
        text = f"{pick.choice(['in 2020', 'card', 'DE'])} {card} {pick.choice(['123', '12/25', '2024', 'DE89 3704 0044 0532 0130 00 BIC'])} x"
        changed = change(text)
        assert card not in changed and "0532 0130" not in changed
        assert pseudonymize_text(changed, Permutation(KEY, undo=True))[0] == text


def test_table_round_trip(spark):
    texts = [None, "", "no data"] + [f"x {v} y" for values in VALUES.values() for v in values] * 2
    docs = spark.createDataFrame([(k, t, None, "q") for k, t in enumerate(texts)] + [(None, "a@b.cd", None, None)],
                                 "doc_id long, text string, n_pseudonyms long, lang string")
    changed = pseudonymize(docs, KEY)
    assert changed.columns == ["doc_id", "text", "lang", "n_pseudonyms"]
    rows = {r.doc_id: r for r in changed.collect()}
    assert rows[0].text is None and rows[1].text == "" and rows[3].text == rows[3 + len(texts[3:]) // 2].text
    restored = pseudonymize(changed, KEY, undo=True).select("doc_id", "text", "lang")
    assert sorted(map(str, restored.collect())) == sorted(map(str, docs.select("doc_id", "text", "lang").collect()))
    assert pseudonymize(docs.limit(0), KEY).collect() == []


@pytest.mark.parametrize("unit", ["9f", "0", "a", "7 ", "a.", "1-", "@", "a@", "AB12", "(12) "])
def test_long_runs_take_time_in_proportion(unit):
    text = unit * (2_000_000 // len(unit))
    start = time.monotonic()
    pseudonymize_text(text + "1@", Permutation(KEY))
    assert time.monotonic() - start < 60


def test_all_of_a_long_key_changes():
    key = "0123456789abcdef" * 32
    changed, _ = pseudonymize_text(key, Permutation(KEY))
    assert sum(a == b for a, b in zip(key, changed)) < 100
    assert pseudonymize_text(changed, Permutation(KEY, undo=True))[0] == key
