import re

from erario.llm import pii

from .conftest import prose

# Made-up personal data for the tests.
PLANTED = [("email", "jo.doe+x@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0147")]


def plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", "card": r"[0-9](?:[\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and pii.luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_match_their_plain_forms():
    texts = ["é " + " ".join(v for _, v in PLANTED), "a@b.c@d.e f@g", "@x.y @@a@b.c", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.0003.4",
             "4111111111111111 4111111111111112 41111111-11111111 4111111111111111000", "+12345678- +1 2 +1(((((( +123456789012345678",
             "x@y. z@w-.q%r@s.t", "1.2.3 4111 1111 1111 1111 22", prose(1)]
    for text in texts:
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def documents(spark):
    rows = [(i, f"{prose(i, 20)} {PLANTED[i % 4][1]} {prose(i + 500, 20)} {i} in {1900 + i} rooms") for i in range(200)]
    rows.append((900, f"{prose(900, 12)} call +1 (202) 555-0147 today {prose(901, 12)} or 555-0147 at night"))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_repeated_mentions_share_a_label(spark):
    docs = documents(spark)
    field = pii.train_field(docs)
    found = {r.doc_id: r for r in pii.find_personal_data(docs, field=field).collect()}
    for r in found.values():
        assert [tuple(s) for s in r.pattern_spans] == sorted(plain_spans(r.text), key=lambda s: (pii.KINDS.index(s[0]), s[1]))
        assert {tuple(s) for s in r.pattern_spans} <= {tuple(s) for s in r.spans}
    assert ("phone", found[900].text.rindex("555"), found[900].text.rindex("555") + 8) in [tuple(s) for s in found[900].spans]
    assert sum(len(r.spans) - len(r.pattern_spans) for r in found.values()) == 1


def test_message_passing_matches_enumeration_on_a_chain():
    import itertools

    import numpy as np
    rng = np.random.default_rng(3)
    k = len(pii.LABELS)
    field = pii.Field(rng.normal(size=(pii.FEATURES, k)), rng.normal(size=(k, k)), rng.normal(size=(k, k)))
    graph = pii.Graph([(0, 0, 1)] * 3, rng.integers(0, pii.FEATURES, (3, 7)), np.array([[0, 1]]), np.array([[1, 2]]))
    unary = field.unary[graph.features].sum(axis=1)
    joint = {x: np.exp(sum(unary[i, x[i]] for i in range(3)) + field.chain[x[0], x[1]] + field.skip[x[1], x[2]])
             for x in itertools.product(range(k), repeat=3)}
    want = [[sum(p for x, p in joint.items() if x[i] == y) / sum(joint.values()) for y in range(k)] for i in range(3)]
    assert np.allclose(pii.label_probabilities(graph, field, sweeps=60), want, atol=1e-6)


def test_odd_rows(odd_docs, no_docs):
    assert pii.find_personal_data(odd_docs).count() == odd_docs.count()
    assert pii.find_personal_data(no_docs).count() == 0


def test_masked_texts_hold_no_personal_data(spark):
    docs = documents(spark)
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert not any(plain_spans(t) for t in texts.values())
    assert texts[0] == f"{prose(0, 20)} <EMAIL> {prose(500, 20)} 0 in 1900 rooms"
