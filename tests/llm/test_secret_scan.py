import random
import re
import string

import numpy as np

from erario.llm import secret_scan

from .conftest import prose

HEX = "0123456789abcdef"


def made_up(rng, alphabet, n):
    """A random string; it is no real credential."""
    return "".join(rng.choice(alphabet) for _ in range(n))


def plain_spans(text):
    found = [("assign", *m.span()) for m in re.finditer(
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_patterns_match_their_plain_forms():
    rng = random.Random(1)
    pieces = ["token", "SECRET", "api_key", "ApiKey", "passwd", "paſſword", "toKen", "=", ":", " ", "  ", '"', "'", "AKIA", "é", "\n", "secret=",
              "abcdef0123456789", "ABCDEFGHIJKL0", "short", "AKIAABCDEFGHIJKLMN", ".", "-"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert secret_scan.pattern_spans(text) == plain_spans(text), text


def documents(spark):
    rng = random.Random(2)
    rows = [(i, f"{prose(i, 40)} token = \"{made_up(rng, HEX, 40)}\" {prose(i + 900, 40)}") for i in range(100)]
    rows += [(i, f"{prose(i, 80)} read_user_by_id_and_name internationalization") for i in range(100, 300)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_models_tell_unseen_random_strings_from_names(spark):
    ratios = secret_scan.train_ratios(documents(spark))
    rng = random.Random(3)
    scores = [secret_scan.ratio(made_up(rng, alphabet, n), ratios) for _ in range(300)
              for alphabet, n in ((string.ascii_letters + string.digits, 20), (HEX.upper(), 32), (HEX, 32))]
    assert np.mean(np.array(scores) >= secret_scan.MIN_RATIO) > 0.98
    names = ["".join(prose(seed, 4).split()).strip(".") for seed in range(5000, 5300)] + ["yonder_velvet_windows", "/river/stones/clouded"]
    assert np.mean([secret_scan.ratio(n, ratios) >= secret_scan.MIN_RATIO for n in names]) < 0.02


def test_found_strings_join_the_pattern_spans(spark):
    rng = random.Random(4)
    loose = made_up(rng, string.ascii_letters + string.digits, 30)
    text = f"é {prose(1)} {loose} {prose(2)} token = {made_up(rng, HEX, 40)} river_stone_clouded_maple"
    ratios = secret_scan.train_ratios(documents(spark))
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios=ratios).first()
    assert [tuple(s) for s in row.pattern_spans] == plain_spans(text)
    assert [tuple(s) for s in row.spans] == [("random", text.index(loose), text.index(loose) + 30), *plain_spans(text)]


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in secret_scan.find_secrets(odd_docs).collect()}
    assert len(found) == 11 and all(found[i].spans == [] for i in (3, 4, 5, 7))
    assert [tuple(s) for s in found[10].spans] == [("hex", 0, 20_000)]
    assert secret_scan.find_secrets(no_docs).count() == 0
    assert secret_scan.find_secrets(no_docs.union(odd_docs.where("text is null"))).first().spans == []
