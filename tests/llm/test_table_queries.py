"""The digests that each query gives for a whole table, against plain Python on the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ferry.llm.merkle_fingerprint import edited_fingerprints
from ferry.llm.pair_encoding import PAIR_TOKENIZER, pair_id_digests
from ferry.llm.piece_encoding import PIECE_MODEL, piece_id_digests
from ferry.llm.repeated_text import first_occurrence_text
from ferry.llm.secret_ownership import document_secrets
from ferry.llm.sequence_packing import WORD_TOKENIZER, packed_training_sequences
from ferry.llm.term_disclosure import document_personal_data
from ferry.llm.url_terms import SITE_RULES, url_verdicts


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if not (data_root / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def spans_digest(spans):
    return sha(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))


def plain_secrets(text):
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for place, (kind, pattern, group, least) in enumerate([
            ("assign", re.compile(assign, re.I | re.A), 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
            ("hex", re.compile("[0-9a-f]+"), 0, 16)]):
        found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain_secrets(text)
        n = Counter(kind for kind, _, _ in spans)
        expected.append((doc_id, n["assign"], n["access"], n["hex"], spans_digest(spans)))
    found = document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m)]


def test_personal_data(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain_personal_data(text)
        n = Counter(kind for kind, _, _ in spans)
        expected.append((doc_id, n["email"], n["ip"], n["card"], n["phone"], spans_digest(spans)))
    found = document_personal_data(spark, folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_url_rules(spark, folder):
    expected = []
    for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        _, there, rest = (r.url or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if there else "", re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(rule), rule, verdict) for verdict, rule in SITE_RULES
                   if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        _, rule, verdict = max(fitting, default=(0, None, None))
        expected.append((r.page_id, host, path, rule, verdict))
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in url_verdicts(spark, folder).collect()]
    assert Counter(found) == Counter(expected)


def test_edited_texts(spark, folder, texts):
    if len({doc_id for doc_id, _ in texts}) < len(texts):
        pytest.skip("documents that share an id have no single next one")
    order = sorted(texts, reverse=True)
    expected = {}
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        expected[doc_id] = len(text), sha(text[:len(text) - half] + after[:half])
    rows = edited_fingerprints(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == expected
    by_text, roots = dict(texts), {}
    for r in rows:
        roots.setdefault(by_text[r.doc_id], set()).add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(found) == 1 for found in roots.values())


def test_piece_ids(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model(PIECE_MODEL))
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text)
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    found = piece_id_digests(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def packed_ids(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_pair_ids(spark, folder, texts):
    library = Tokenizer.from_file(model(PAIR_TOKENIZER))
    library.no_truncation()
    library.no_padding()
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(packed_ids(ids)), sha(library.decode(ids, skip_special_tokens=False))))
    found = pair_id_digests(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_packed_pieces(spark, folder, texts):
    library = Tokenizer.from_file(model(WORD_TOKENIZER))
    library.no_truncation()
    library.no_padding()
    expected = []
    for doc_id, text in texts:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(packed_ids(part))))
    rows = packed_training_sequences(spark, folder).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(expected)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096


def test_first_occurrences(spark, folder, texts):
    if len({doc_id for doc_id, _ in texts}) < len(texts):
        pytest.skip("documents that share an id have no order")
    seen, expected = set(), {}
    for doc_id, text in sorted(texts):
        data = text.encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                            sha(bytes(b for b, out in zip(data, gone) if not out)))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in first_occurrence_text(spark, folder).collect()}
    assert found == expected
