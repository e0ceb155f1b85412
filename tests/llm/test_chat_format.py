"""Formatted conversations read back exactly. All chat turns here are invented."""

from __future__ import annotations

import hashlib

from farecrest.llm import chat_format as c

TURNS = "conv_id long, turn long, role string, text string"
ROWS = [
    (1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 2, "assistant", "more <|end|> & &lt;| &amp;"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "system", None), (3, 1, None, "no role"), (3, 2, "assistant", ""), (3, 3, "assistant", "<"),
    (3, 4, "assistant", "|text|>\n"), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (4, None, "user", "first"),
    (5, 0, "us<|text|>er", "odd role"), (6, 0, "assistant", "é😀" * 3000)]


def test_round_trip(spark):
    got = {r.conv_id: r for r in c.conversation_digests(spark.createDataFrame(ROWS, TURNS)).collect()}
    assert len(got) == 6
    for conv, r in got.items():
        own = sorted((x for x in ROWS if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        listed = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        trained = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_adjacent_turns_share_a_block_and_texts_cannot_break_out(spark):
    got = {r.conv_id: r for r in c.format_conversations(spark.createDataFrame(ROWS, TURNS)).collect()}
    assert got[1].formatted.startswith("<|role|>user<|text|>hi<|end|><|role|>assistant<|text|>hello<|next|>more ")
    assert got[1].formatted.count(c.END) == 2
    assert "</s>" not in got[2].formatted and "[INST]" not in got[2].formatted
    assert all("".join(p.piece for p in r["mask"]) == r.formatted for r in got.values())


def test_no_conversations(spark):
    assert c.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
