"""Secret spans against a plain search with the same rules. All credentials here are invented."""

from __future__ import annotations

import hashlib
import re

from frames import documents, prose, rows_by

from farecrest.llm import secret_scan as s

KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]

# Made-up credentials and near misses.
TEXTS = [
    None, "", "nothing to see", 'PassWord = "hunter2hunter2" and token:abc', "secret: token: abcdefgh12",
    "api_key=ABCDEFGH12 apikey='zzzzzzzz' api__key=zzzzzzzzz", "AKIA" + "B" * 12 + " AKIA" + "B" * 11,
    "xAKIAAKIA0123456789Z", "f" * 32 + " " + "a" * 31 + "g" + "0" * 40, "token=" + "0" * 32,
    "é😀 passwd:\x20\x20'12345678' ñ " + "ab" * 20, "token=secret=abcdefghijk", "token=12345678\n" * 300,
    prose(1, 4000) + " secret = 'qwertyuiop' " + prose(2, 200)]


def searched(text):
    found = []
    for place, (kind, pattern, group, least) in enumerate(KINDS):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_base_spans_equal_plain_search(spark):
    got = rows_by(s.find_secrets(documents(spark, TEXTS)), "doc_id")
    for i, text in enumerate(TEXTS):
        want = searched(text)
        assert [got[i]["n_" + k[0]] for k in KINDS] == [sum(w.startswith(k[0]) for w in want) for k in KINDS], text
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert got[i].spans.split(",") == (want or [""])


def test_prefixed_tokens_are_added(spark):
    token = "gh" + "p_" + "Ab1" * 12  # invented
    got = s.find_secrets(documents(spark, [f"see {token} here"])).first()
    assert got.spans == f"github:4:{4 + len(token)}" and got.n_assign == 0


def test_queries_follow_from_expressions():
    assert s.trigram_query("api_?key") == [{"api", "pik", "ike", "key"}, {"api", "pi_", "i_k", "_ke", "key"}]
    assert s.trigram_query("[0-9a-f]{32,}") == [set()]
    assert {"akia"[i:i + 3] for i in range(2)} in s.trigram_query(s.BASE_RULES[1].pattern)


def test_masking_leaves_the_rest(spark):
    docs = documents(spark, TEXTS)
    masked = s.mask_secrets(docs)
    assert masked.columns == docs.columns
    got = rows_by(masked, "doc_id")
    assert got[0].text is None and got[2].text == TEXTS[2]
    assert got[3].text == '[SECRET]" and token:abc'
    assert got[9].text == "[SECRET]"
    assert all(not searched(r.text) for r in got.values())
