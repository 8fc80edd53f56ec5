import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erario.llm.jobs import vocabulary_file
from erario.llm.packing import Capacity, WordEncoder, best_fit, cut_pieces, pack_documents

from .conftest import prose


@pytest.fixture(scope="module")
def definition():
    with open(vocabulary_file(), encoding="utf-8") as file:
        return file.read()


def test_word_by_word_ids_are_the_tokenizers(definition):
    plain, words = Tokenizer.from_str(definition), WordEncoder(definition)
    for text in ("", "  two  gaps ", "It's É́ á ́b ΑΣ Σ İstanbul\n\nline\tTab x\r\ny", "<|endoftext|> <|ENDOFTEXT|>",
                 "A<|startoftext|>B", "a\x01b", "tab\vfeed\fend", "end. end, end., 3, É. é, ... .. .", "don'T we'LL 123 $$$", "漢字 かな 🎉 !",
                 "T\u0308est H\u0331 W\u030a J\u030c t\u0308 A\u0308", prose(3)):
        assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_other_vocabularies_encode_whole_texts():
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "It's  two words.\n" + prose(3)
    words = WordEncoder(definition)
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


def full(lengths, capacity):
    sequence, offset = best_fit(np.array(lengths), capacity)
    bins = defaultdict(list)
    for n, s, o in zip(lengths, sequence, offset, strict=True):
        bins[s].append((o, n))
    for pieces in bins.values():
        at = 0
        for o, n in sorted(pieces):
            assert o == at
            at += n
        tokens, documents, attention = capacity.limits()
        assert at <= tokens and len(pieces) <= documents and sum(n * n for _, n in pieces) <= attention
    return len(bins)


def test_every_capacity_holds_and_few_sequences_are_used():
    rng = random.Random(1)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1))) + 0 or 1 for _ in range(4000)]
    for score in ("norm", "dot"):
        assert full(lengths, Capacity(score=score)) <= 1.01 * sum(lengths) / 2048 + 1
        assert full(lengths, Capacity(documents=4, attention=2048**2, score=score)) >= len(lengths) / 4
    assert full([1024] * 10, Capacity(attention=1024**2 + 5, tokens=1024)) == 10
    assert full([], Capacity()) == 0


def test_pieces_hold_the_whole_documents(odd_docs, definition, no_docs):
    plain = Tokenizer.from_str(definition)
    packed = pack_documents(odd_docs, vocabulary_file(), keep_ids=True).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = defaultdict(dict)
    for r in packed:
        assert r.start == 2048 * r.piece and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id][r.piece] = r.ids
    for doc, text in texts.items():
        ids = [i for _, piece in sorted(got[doc].items()) for i in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(r.doc_id == 7 for r in packed) == 2
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert pack_documents(no_docs, vocabulary_file()).count() == 0
    assert "ids" not in cut_pieces(odd_docs, vocabulary_file()).columns


def test_repeated_rows_spread_over_the_groups(spark, monkeypatch):
    monkeypatch.setattr("erario.llm.packing.GROUP_PIECES", 100)
    docs = spark.createDataFrame([(None, "")] * 1000, "doc_id long, text string")
    groups = [r[0] for r in pack_documents(docs, vocabulary_file()).selectExpr("sequence_id % 10").collect()]
    assert len(groups) == 1000 and max(map(groups.count, range(10))) < 200
