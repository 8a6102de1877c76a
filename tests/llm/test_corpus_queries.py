"""The corpus queries on a small folder of tables: digests, span strings and held-out parts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece

from surveylens.llm import queries
from surveylens.llm.word_pieces import MODEL_FILE

WORDS = {
    "aa": "kalo mira tonu sepa lido vanu rako pelu".split(),
    "bb": "xhurst gwyndl brokth zhemp frayng skwold thrump ghelv".split(),
}
SHARED = "This line of more than forty characters stands in many documents"
# Made up for the test: none of these belongs to anybody.
PERSONAL = "Write to jo.doe@example.org or 10.0.0.1, call +1 (555) 010-9999, pay with 4111 1111 1111 1111. ñ a@b.c 300.1.1.1"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts() -> dict[int, tuple[str | None, str | None]]:
    """Text and language of each document, with odd ones at the end."""
    made = {}
    for k in range(240):
        lang = ("aa", "bb")[k % 2]
        words = " ".join(WORDS[lang][(k * step + step) % 8] for step in range(1, 30))
        made[k] = (words + (f"\n  {SHARED.upper()}\t\nend {k}" if k % 30 == 0 else ""), lang)
    made[500] = (PERSONAL, "aa")
    made[501] = (None, "aa")
    made[502] = ("", None)
    made[503] = ("12 34 !", "bb")
    return made


def part(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def write(spark, tmp_path_factory):
    def written(documents: dict[int, tuple[str | None, str | None]], labels: dict[int, int]) -> str:
        folder = str(tmp_path_factory.mktemp("corpus"))
        rows = [(k, text, lang, "web", len(text or "")) for k, (text, lang) in documents.items()]
        ddl = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT"
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/documents.parquet")
        marked = [(k, 1, toxic) for k, toxic in labels.items()]
        spark.createDataFrame(marked, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
        return folder

    return written


@pytest.fixture(scope="module")
def folder(write):
    return write(texts(), {})


def by_document(frame) -> dict[int, object]:
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_piece_digests_are_those_of_the_library(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    got = by_document(queries.piece_encoding(spark, folder))
    assert got.keys() == texts().keys()
    for doc_id, (text, _) in texts().items():
        ids = library.encode(text or "", add_eos=True)
        wanted = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
        assert (got[doc_id].n_tokens, got[doc_id].ids_sha256, got[doc_id].decoded_sha256) == wanted


def test_line_digests_cover_what_stays(spark, folder):
    got = by_document(queries.repeated_line_removal(spark, folder))
    lines = {k: (text or "").split("\n") for k, (text, _) in texts().items()}
    holders: dict[str, set[int]] = {}
    for doc_id, own in lines.items():
        for line in own:
            holders.setdefault(line.strip(" \t").lower(), set()).add(doc_id)
    shared = {key: max(ids) for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    assert SHARED.lower() in shared
    for doc_id, own in lines.items():
        kept = [line for line in own if shared.get(line.strip(" \t").lower(), doc_id) == doc_id]
        row = got[doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(own), len(own) - len(kept), sha("\n".join(kept)))


def test_spans_are_listed_by_kind_and_place(spark, folder):
    row = by_document(queries.personal_data_spans(spark, folder))[500]
    places = []
    for kind, wanted in [
        ("email", ["jo.doe@example.org", "a@b.c"]),
        ("ip", ["10.0.0.1"]),
        ("card", ["4111 1111 1111 1111"]),
        ("phone", ["+1 (555) 010-9999"]),
    ]:
        places += [f"{kind}:{m.start()}:{m.end()}" for text in wanted for m in re.finditer(re.escape(text), PERSONAL)]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 1, 1)
    assert row.base_sha256 == sha(",".join(places))
    assert set(places) <= set(row.spans.split(","))


def test_documents_without_personal_data_have_the_empty_digest(spark, folder):
    got = by_document(queries.personal_data_spans(spark, folder))
    assert all(got[k].base_sha256 == sha("") and got[k].n_email == 0 for k in (1, 501, 502, 503))


def test_languages_of_held_out_documents_teach_nothing(spark, folder, write):
    got = by_document(queries.document_languages(spark, folder))
    assert {k for k, row in got.items() if row.held_out} == {k for k in texts() if part(k, 4) == 2}
    assert all(got[k].lang_pred == texts()[k][1] for k in range(240))
    assert all((got[k].lang_pred, got[k].score) == ("und", 0.0) for k in (501, 502, 503))

    swapped = {"aa": "bb", "bb": "aa"}
    other = {k: (text, swapped.get(lang, lang) if part(k, 4) == 2 else lang) for k, (text, lang) in texts().items()}
    again = by_document(queries.document_languages(spark, write(other, {})))
    assert {k: (r.lang_pred, r.score) for k, r in again.items()} == {k: (r.lang_pred, r.score) for k, r in got.items()}


def test_labels_of_held_out_documents_teach_nothing(spark, write):
    insult = "grobnaxt"  # made up for the test
    documents = {k: (f"{text} {insult} {k}" if k % 3 == 0 else f"{text} {k}", lang) for k, (text, lang) in texts().items()}
    labels = {k: int(k % 3 == 0) for k in documents}
    got = by_document(queries.toxicity_scores(spark, write(documents, labels)))
    held_out = {k for k in documents if part(k, 5) == 0}
    assert {k for k, row in got.items() if row.held_out} == held_out
    assert Counter(row.predicted == (row.score >= 0.5) for row in got.values()) == {True: len(documents)}
    assert sum(got[k].predicted == labels[k] for k in held_out) >= 0.9 * len(held_out)

    flipped = {k: 1 - toxic if k in held_out else toxic for k, toxic in labels.items()}
    again = by_document(queries.toxicity_scores(spark, write(documents, flipped)))
    assert {k: row.score for k, row in again.items()} == {k: row.score for k, row in got.items()}
