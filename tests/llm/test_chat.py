"""Chat formatting: round trips and turn order. All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from gridlake.llm.chat import escape, format_conversations, read_turns, summarize_formatted, unescape

SCHEMA = "conv_id long, turn long, role string, text string, valid string"


def test_escaping_is_reversible():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices(["<", "|", "\\", "<|", "im_end|>", "\n", "a"], k=pick.randrange(9)))
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_turns_are_read_back(spark):
    pick = random.Random(6)
    parts = ["<|im_end|>\n", "<|im_start|>user\n", "\\", "é", "日本", "\n", "<\\|", " ok ", ""]
    roles = ["system", "user", "assistant", "assistant", None, "a\nb", "<|im_end|>", "\\n"]
    turns = [(k % 40 if k % 41 else None, pick.choice([k, k, 7, None]), pick.choice(roles),
              pick.choice([None, "".join(pick.choices(parts, k=5))]), "x") for k in range(400)]
    first = lambda value: (value is not None, value or 0)
    expected = {}
    for conv_id, _, role, text, _ in sorted(turns, key=lambda t: (first(t[1]), t[2] or "", t[3] or "")):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    formatted = format_conversations(spark.createDataFrame(turns, SCHEMA))
    texts = {}
    for r in sorted(formatted.collect(), key=lambda r: r.position):
        texts[r.conv_id] = texts.get(r.conv_id, "") + "".join(s.text for s in r.segments)
    assert {k: read_turns(t) for k, t in texts.items()} == expected
    rows = summarize_formatted(formatted).collect()
    assert len(rows) == len(expected)
    for r in rows:
        own = expected[r.conv_id]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.formatted_chars == len(texts[r.conv_id])
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_turn_order(spark):
    orders = {"sua": True, "ua": True, "uaua": True, "u": False, "a": False, "uu": False, "uau": False,
              "usa": False, "uuaa": False, "suaa": False, "xa": False, "uaaua": False}
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    turns = [(k, n, names[c], "hm", "") for k, order in enumerate(orders) for n, c in enumerate(order)]
    rows = summarize_formatted(format_conversations(spark.createDataFrame(turns, SCHEMA))).collect()
    assert {r.conv_id: r.valid for r in rows} == dict(enumerate(orders.values()))
    assert summarize_formatted(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
