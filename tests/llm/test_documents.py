"""Text operators against plain Python versions, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import language, near_duplicates, packing, piece_transducer, quality, repeats, token_counts

SCHEMA = "doc_id long, text string, lang string, score string, n long"
WORDS = {"en": "the house and river under old trees walk slowly home again with bread".split(),
         "de": "das haus und der fluss unter alten bäumen gehen langsam nach hause mit brot".split(),
         "fr": "la maison et le fleuve sous les vieux arbres marcher lentement avec du pain".split()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Made-up texts: three languages, copies, shared passages, junk and odd rows."""
    draw = random.Random(5)
    rows, passage = [], " ".join(draw.choice(WORDS["en"]) for _ in range(40))
    for number in range(90):
        lang = ("en", "de", "fr")[number % 3]
        text = " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", ",", "\n"]) for _ in range(draw.randint(12, 120)))
        if number % 9 == 0:
            text = f"{text} {passage} {text[:50]}"
        rows.append((number, text, lang))
    copied = rows[4][1].split(" ")
    rows += [(100, rows[4][1], "de"), (101, " ".join([*copied[:-1], "changed"]), "de"), (102, rows[4][1].upper(), None)]
    rows += [(110, None, "en"), (111, "", "en"), (112, " \n\t ", None), (113, "one", None), (114, "one", None),
             (115, "12 34 §§", "fr"), (116, "né́ 日本 <|endoftext|> ÀÉ x\r\ny  z", None), (117, "ab" * 400, "en"),
             (118, "row row row row row row row row row row row row", "en"), (119, "word " * 60_000, "en")]
    return [(*row, "extra", 1) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def found(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_quality_measures_equal_plain_counts(spark, docs, rows):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(90)], "doc_id long, quality int, toxic int")
    got = found(quality.score_documents(docs, labels))
    for doc_id, text, *_ in rows:
        w, row = words(text), got[doc_id]
        grams = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often = {g for g in set(grams) if grams.count(g) > 1} if len(w) < 1000 else set(grams)
        covered = {k + j for k, g in enumerate(grams) if g in often for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed), doc_id
        assert not (failed and row.kept)


def test_quality_rejects_text_that_trusted_documents_never_show(spark, docs):
    junk = spark.createDataFrame([(1000 + k, "buy@@@ now### " * 3 + f"zz{k}qq## xx@@ kk## jj@@ vv##", None, None, 1)
                                  for k in range(20)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(90)], "doc_id long, quality int, toxic int")
    scores = found(quality.score_documents(docs.union(junk), labels))
    worst_good = min(scores[i].score for i in range(90))
    assert max(scores[1000 + k].score for k in range(20)) < worst_good
    kept = {r.doc_id for r in quality.keep_good(docs.union(junk), labels, min_score=worst_good).collect()}
    assert not any(k >= 1000 for k in kept) and len(kept & set(range(90))) > 80


def test_language_of_held_out_texts(docs, rows):
    model = language.train(docs.where("doc_id % 4 != 0"))
    got = found(language.identify(docs, model))
    tried = [(i, lang) for i, _, lang, *_ in rows if i < 90 and i % 4 == 0]
    assert sum(got[i].lang_pred == lang for i, lang in tried) >= 0.95 * len(tried)
    assert {got[i].lang_pred for i in (110, 111, 112)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_codewords_differ_in_several_bits():
    for count in (2, 3, 4, 9):
        codes = language.codewords(count)
        assert min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k]) >= 4


def exact_components(rows, size=5):
    low = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for doc_id, text, *_ in rows:
        w = words((text or "").translate(low))
        sets[doc_id] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[i]] == parent[i] for i in parent):
            break
    return sets, parent


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size):
    sets, parent = exact_components(rows, size)
    got = found(near_duplicates.group_documents(docs, size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}
    kept = near_duplicates.keep_one_of_each(docs, size)
    assert kept.columns == docs.columns and kept.count() == len(set(parent.values()))


def test_texts_alike_only_on_short_shingles_are_both_kept(spark):
    """Three changed words of 112 leave 80 % of the 4-word shingles but 76 % of the 5-word ones."""
    text = [f"w{k}" for k in range(112)]
    other = [f"other{k}" if k in (20, 50, 80) else word for k, word in enumerate(text)]
    pair = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(other))], "doc_id long, text string")
    assert near_duplicates.keep_one_of_each(pair).count() == 2
    assert near_duplicates.keep_one_of_each(pair, 4).count() == 1


def test_sampled_sets_and_divided_regions_give_the_same_groups(docs, monkeypatch):
    """Large sets and crowded regions take other ways to the same links."""
    want = found(near_duplicates.group_documents(docs))
    monkeypatch.setattr(near_duplicates, "SAMPLE", 48)
    monkeypatch.setattr(near_duplicates, "LIKELY_PERCENT", 40)
    assert found(near_duplicates.group_documents(docs)) == want
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    assert found(near_duplicates.group_documents(docs)) == want


def texts_on_one_template():
    """Made-up texts of 15 fixed and 15 chosen passages, each held by many; the last 20 have a near copy."""
    draw, rows = random.Random(3), []
    for number in range(320):
        text = [f"p{k}v{draw.randint(0, 1) if k % 2 else 0}w{j}" for k in range(30) for j in range(10)]
        rows.append((number, " ".join(text)))
        if number >= 300:
            at = draw.randint(20, 250)
            rows.append((1000 + number, " ".join([*text[:at], *(f"changed{number}x{k}" for k in range(25)), *text[at + 25:]])))
    return rows


def test_near_duplicates_are_found_in_a_crowd_on_one_template(spark, monkeypatch):
    rows = texts_on_one_template()
    _, parent = exact_components(rows)
    monkeypatch.setattr(near_duplicates, "LEAF", 2)
    got = found(near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == parent


def test_near_duplicates_are_found_behind_many_likelier_pairs(spark, monkeypatch):
    """Small samples of the sets rank many near misses before the only true partner."""
    rows = texts_on_one_template()
    _, parent = exact_components(rows)
    monkeypatch.setattr(near_duplicates, "SAMPLE", 24)
    monkeypatch.setattr(near_duplicates, "LIKELY_PERCENT", 40)
    monkeypatch.setattr(near_duplicates, "CLOSEST", 1)
    got = found(near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == parent


def test_repeats_equal_a_plain_scan(docs, rows):
    got, seen = found(repeats.removal_report(docs)), set()
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[[k, k + 100]] += 1, -1
            seen.add(data[k:k + 100])
        mask = np.cumsum(gone)[:-1] > 0
        rest = bytes(np.frombuffer(data, np.uint8)[~mask])
        spans = int((np.diff(np.concatenate([[0], mask.astype(int)])) == 1).sum())
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(data), mask.sum(), spans, hashlib.sha256(rest).hexdigest()), doc_id


def test_batch_borders_do_not_change_what_repeats(spark, docs):
    """Copies are settled within a batch where both came in one, and across batches otherwise."""
    option = "spark.sql.execution.arrow.maxRecordsPerBatch"
    want, before = found(repeats.removal_report(docs)), spark.conf.get(option)
    spark.conf.set(option, 2)
    try:
        assert found(repeats.removal_report(docs)) == want
    finally:
        spark.conf.set(option, before)


def test_crowded_anchors_give_the_same_ranges(docs, monkeypatch):
    want = {i: r.kept_sha256 for i, r in found(repeats.removal_report(docs)).items()}
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert {i: r.kept_sha256 for i, r in found(repeats.removal_report(docs)).items()} == want


def test_token_counts_equal_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, got = Tokenizer.from_file(path), found(token_counts.count_tokens(docs, path))
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens) == (len((text or "").encode()), len(ids)), doc_id


def test_packing_keeps_all_tokens_without_gaps(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(packing.tokenize_pieces(docs, path, 256), 256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, *_ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], doc_id
        assert all(p.length == 256 for p in own[:-1]) and all(p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert len(by_sequence) <= 1.05 * sum(p.length for p in pieces) / 256 + 1


def test_packed_documents_hold_their_ids(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    got = found(packing.pack_documents(docs.where("doc_id < 90"), folder))
    for doc_id, text, *_ in rows[:90]:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids, doc_id


def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = found(piece_transducer.encode_documents(docs, path))
    for doc_id, text, *_ in rows:
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == library.encode(text or ""), doc_id
        assert got[doc_id].restored


def test_search_follows_long_pieces_first_and_steps_back():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, codes = piece_transducer.load_pieces(path)
    whole = max((piece for piece in pieces if piece[1:].isalpha() and piece[0] == piece_transducer.BLANK), key=len)
    transducer = piece_transducer.Transducer(pieces, codes)
    assert transducer.shortest_path(whole) == [whole]
    assert list(transducer.joins) == [("", whole)]  # no shorter piece was tried
    # Made-up words; most need pieces shorter than the longest that fits.
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("aeinorst ñ語.", k=draw.randint(1, 40)))
        assert np.frombuffer(transducer.encode(text), "<u4").tolist() == library.encode(text), text


def test_models_that_weigh_pieces_by_probability_are_rejected(rows, tmp_path):
    import sentencepiece
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter([text for _, text, *_ in rows[:90]]), model_prefix=str(tmp_path / "unigram"), vocab_size=90,
        hard_vocab_limit=False, model_type="unigram", normalization_rule_name="identity", remove_extra_whitespaces=False,
        minloglevel=2)
    with pytest.raises(ValueError, match="merge-based"):
        piece_transducer.load_pieces(str(tmp_path / "unigram.model"))


def test_encoded_documents_hold_their_ids(spark, docs, rows, tmp_path):
    import sentencepiece
    folder = os.environ["TOKENIZER_DIR"]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = found(piece_transducer.encoded_documents(spark, str(tmp_path), folder))
    assert all(np.frombuffer(got[i].ids, "<u4").tolist() == library.encode(text or "") for i, text, *_ in rows)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (quality.score_documents(none, labels), quality.keep_good(none, labels),
                   language.identify(none, language.train(none)), near_duplicates.group_documents(none),
                   repeats.removal_report(none), repeats.remove_repeats(none), packing.pack_documents(none, folder),
                   token_counts.count_tokens(none, os.path.join(folder, "byte_bpe_50k.json"))):
        assert result.agg(F.count("*")).first()[0] == 0
