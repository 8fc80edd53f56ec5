from collections import Counter

from erario.llm.quality import DEFAULT_RULES, TextMeasures, cascade_order, quality_cascade

from .conftest import prose


def repeated_words(text):
    words = text.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})


def test_repeated_words_match_counted_windows():
    for text in (prose(1), prose(1) + " " + prose(1), "a b " * 9, "a " * 8, "a " * 9, "", prose(2, 20) + " x " + prose(2, 9)):
        assert TextMeasures(text).n_repeat_words == repeated_words(text)


def test_measures_of_a_small_text():
    m = TextMeasures("Aé #1\n\nAé #1\n x|\t y")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines) == (6, 11, 3, 1)


def test_verdicts_do_not_depend_on_the_order(odd_docs):
    results = [{(r.doc_id, r.kept) for r in quality_cascade(odd_docs, order=order).collect()}
               for order in (list(DEFAULT_RULES), list(DEFAULT_RULES)[::-1])]
    assert results[0] == results[1]
    assert {(1, True), (3, False), (4, False), (7, False)} <= results[0]


def test_cascade_runs_cheap_selective_rules_first(spark):
    docs = spark.createDataFrame([(prose(i, 3000) if i % 2 else "short",) for i in range(60)], "text string")
    order = [r.name for r in cascade_order(docs, sample_fraction=1.0)]
    assert order[0] == "too_few_words"
    assert sorted(order) == sorted(r.name for r in DEFAULT_RULES)


def test_junk_goes_and_prose_stays(spark):
    rows = [("prose", prose(3)), ("symbols", prose(3).replace(" ", "$$$ ")), ("shouting", prose(3).upper()),
            ("repeats", "stone " * 60), ("lines", "\n".join([prose(4, 9)] * 3 + [prose(5, 9)]))]
    verdicts = {r.name: r.kept for r in quality_cascade(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert verdicts == {"prose": True, "symbols": False, "shouting": False, "repeats": False, "lines": False}


def test_empty_table(no_docs):
    result = quality_cascade(no_docs, measures=("n_words",))
    assert result.columns == ["doc_id", "text", "kept", "rejected_by", "n_words"]
    assert result.count() == 0
