"""All credentials here are made up for the test."""

import random
import re

from kiln.llm.secret_scan import (_dealt, _distinct_examples, _text_examples, find_secrets, fit, other_candidates,
                                  redact, views)

SCHEMA = "doc_id long, text string, findings string"


def plain_spans(text):
    """The three patterns as defined: match first, then drop matches that are too short."""
    text, found = text or "", []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] if len(m[2]) >= 8 else []
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}")] if len(m[0]) >= 16 else []
    for m in re.finditer(r"[0-9a-f]+", text):
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}")] if len(m[0]) >= 32 else []
    return [s for *_, s in sorted(found)]


def texts(n=500, unclear=True):
    """``unclear`` adds values that look secret but that no pattern covers."""
    rng = random.Random(6)
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    words = ["lorem", "ipsum", "é", "dolor:", "sit", "host12.example-mail.com", "reference/2024/annual-report"]
    for i in range(n):
        parts = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.choice([0, 1, 2])):
            secret = rng.choice([f"password={hexes(18)}", f'Token = "{hexes(40)}"', "AKIA" + hexes(16).upper(), f"secret: token: {hexes(9)}",
                                 "api_key=short", "AKIAAKIA12", hexes(64), "apikey' : ' x",
                                 *([f"paſsword={hexes(18)}", hexes(31)] if unclear else [])])
            parts.insert(rng.randint(0, len(parts)), secret)
        yield i, " ".join(parts), None


def test_patterns_and_learnt_findings(spark):
    hidden = "the entry phrase is 4f9a01c27bd83e5510 they said"
    rows = [*texts(), (900, None, None), (901, "", None), (902, hidden, None), (903, "word " * 200_000 + "token=abcdefgh12", None)]
    docs = spark.createDataFrame([*rows, (None, "password=abcdefgh12", None)], SCHEMA).repartition(3)
    model = fit(spark.createDataFrame(texts(unclear=False), SCHEMA))
    assert 0 < model.threshold <= 1
    got = {r.doc_id: r.findings for r in find_secrets(docs, model).collect()}
    assert len(got) == len(rows) + 1
    for i, text, _ in rows:
        assert [f"{f.kind}:{f.start}:{f.end}" for f in got[i] if f.kind != "learnt"] == plain_spans(text)
        assert [f.start for f in got[i]] == sorted(f.start for f in got[i])
    assert not any("example-mail" in text[f.start:f.end] for i, text, _ in rows for f in got[i] if f.kind == "learnt")
    assert [hidden[f.start:f.end] for f in got[902]] == ["4f9a01c27bd83e5510"]
    clean = redact(docs, model)
    assert clean.columns == docs.columns
    cleaned = {r.doc_id: r.text for r in clean.collect()}
    assert cleaned[900] is None and cleaned[902] == "the entry phrase is [secret] they said"
    assert cleaned[903] == "word " * 200_000 + "[secret]"


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "nothing here", None)], SCHEMA)
    assert find_secrets(docs, fit(docs)).first().findings == []
    assert find_secrets(docs.limit(0), fit(docs.limit(0))).count() == 0


def test_few_examples_among_many_documents(spark):
    """Five secrets and five harmless tokens suffice, however rare they are."""
    rng = random.Random(8)
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    rows = [(i, "plain words only", None) for i in range(30_000)]
    for i in range(5):
        rows[6000 * i] = (6000 * i, f"they wrote password={hexes(20)} there", None)
        rows[6000 * i + 1] = (6000 * i + 1, f"mail to someone@host{i}.example-mail.com today", None)
    model = fit(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert model.threshold <= 1
    hidden = spark.createDataFrame([(1, f"the entry phrase is {hexes(20)} they said", None)], SCHEMA)
    assert [f.kind for f in find_secrets(hidden, model).first().findings] == ["learnt"]


def test_sample_is_bounded_and_ignores_partitions(spark):
    """No example is left out: the parts that a task learns from are bounded, not their number."""
    docs = spark.createDataFrame(texts(), SCHEMA)
    every = sorted({example for _, text, _ in texts() for example in _text_examples(text)})
    totals = [sum(label == own for own, _ in every) for label in (0, 1)]
    parts = -(-max(totals) // 100)
    one, many = (sorted(map(tuple, _dealt(_distinct_examples(docs.repartition(n)), parts, 100, 3).collect())) for n in (1, 7))
    assert one == many and parts > 1
    assert sorted((label, bytes(codes)) for _, copy, _, label, codes in one if copy == 0) == every
    assert len({(label, bytes(codes), fold) for _, _, fold, label, codes in one}) == len(every)
    for label, total in enumerate(totals):
        sizes = [sum(r[0] == part and r[3] == label for r in one) for part in range(parts)]
        assert all(min(50, total) <= size <= 101 for size in sizes)


def test_parts_learn_together(spark):
    hidden = "the entry phrase is 4f9a01c27bd83e5510 they said"
    model = fit(spark.createDataFrame(texts(unclear=False), SCHEMA), part_size=2_000)
    rows = spark.createDataFrame([(1, hidden, None), (2, "mail to host12.example-mail.com or reference/2024/annual-report", None)], SCHEMA)
    found = {r.doc_id: [f.kind for f in r.findings] for r in find_secrets(rows, model).collect()}
    assert found == {1: ["learnt"], 2: []}


def test_short_and_long_candidates_are_seen_whole():
    assert other_candidates("pwd: k7Qm2x9Z or a1b2c3d", []) == [(5, 13)]
    value = "eyJ0" + "a1" * 60
    seen = lambda v, after: b"".join(codes.tobytes() for codes in views(f"key {v}{after}", 4, 4 + len(v)))
    middle = value[:70] + "Z" + value[71:]
    assert len({seen(value, " ends"), seen(value, ".html"), seen(value[:-1] + "=", " ends"), seen(middle, " ends")}) == 4
    for n in range(1, 200):  # Every run of five characters lies whole in some view.
        text = "".join(chr(33 + (i * i + i // 7) % 90) for i in range(n))
        shown = ["".join(chr(c - 128) for c in codes if c >= 128) for codes in views(text, 0, n)]
        assert all(any(text[i:i + 5] in part for part in shown) for i in range(n))


def test_assigned_values_need_no_digit():
    found = lambda text: [text[s:e] for s, e in other_candidates(text, [])]
    assert found("pwd: hunterhunter and passphrase='Correct.Horse' but ordinary words") == ["hunterhunter", "Correct.Horse"]
    assert found("=" * 300_000) == []
