"""The corpus jobs over whole tables, odd rows among them, against plain restatements of what they return."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tarmac.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
CREDENTIALS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 0, 20),
    "hex": (r"([0-9a-f]+)", 0, 24),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str | None]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    assert len(set(table["doc_id"])) == len(table["doc_id"])
    return dict(zip(table["doc_id"], table["text"]))


def by_id(rows, texts) -> dict:
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return {row.doc_id: row for row in rows}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def test_quality_measures_of_every_document(spark, folder, texts):
    for doc_id, row in by_id(queries.document_quality(spark, folder).collect(), texts).items():
        text = texts[doc_id] or ""
        words, lines = WORDS.findall(text), text.split("\n")
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for line, n in Counter(lines).items() if WORDS.search(line)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_credentials_of_every_document(spark, folder, texts):
    for doc_id, row in by_id(queries.document_secrets(spark, folder).collect(), texts).items():
        spans = [(match.start(), i, f"{kind}:{match.start()}:{match.end()}")
                 for i, (kind, (pattern, flags, least)) in enumerate(CREDENTIALS.items())
                 for match in re.finditer(pattern, texts[doc_id] or "", flags) if len(match[1]) >= least]
        names = [name for *_, name in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(i == k for _, i, _ in spans) for k in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row.spans.split(","))


def test_near_copy_groups_of_every_document(spark, folder, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = WORDS.findall(lower(text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(run.encode(), 42) for run in runs], ">u8")
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        prints[doc_id] = np.packbits(2 * ones > len(runs)).tobytes().hex()
    groups = {doc_id: doc_id for doc_id in texts}
    for a in sorted(texts):
        for b in texts:
            if groups[a] != groups[b] and (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= 2:
                old, new = sorted((groups[a], groups[b]), reverse=True)
                groups = {doc_id: new if group == old else group for doc_id, group in groups.items()}
    rows = by_id(queries.near_copy_groups(spark, folder).collect(), texts)
    assert {i: (row.fingerprint, row.component_id) for i, row in rows.items()} == {i: (prints[i], groups[i]) for i in texts}


def test_pieces_hold_every_token_once(spark, folder, texts):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    ids = {i: np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4") for i, text in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())
    assert pieces.keys() == ids.keys()
    whole = {**{("document", i): (parts, len(ids[i])) for i, parts in pieces.items()},
             **{("sequence", i): (parts, None) for i, parts in sequences.items()}}
    for (kind, _), (parts, size) in whole.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == size if kind == "document" else at <= 2048


def test_archives_hold_every_page(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "html"]).to_pydict()
    payloads = {i: (html or "").encode() for i, html in zip(pages["page_id"], pages["html"])}
    first = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    expected = Counter((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                        "response" if first[data] == i else "revisit", None if first[data] == i else first[data])
                       for i, data in payloads.items())
    rows = queries.page_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, rows.collect())) == expected


def test_likelihoods_of_every_document(spark, folder, texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    tokens = {i: [*WORDS.findall(lower(text or "")), None] for i, text in texts.items()}
    seen = Counter(token for i, row in tokens.items() if not held_out[i] for token in row)
    total = seen.total()
    for i, row in by_id(queries.document_likelihoods(spark, folder).collect(), texts).items():
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[i], len(tokens[i]), sum(seen[token] > 0 for token in tokens[i]), total)
        assert row.base_score == pytest.approx(sum(
            math.log10((seen[token] + 0.1) / (total + 0.1 * (len(seen) + 1))) for token in tokens[i]))
        assert -math.inf < row.score < 0


def test_languages_of_held_out_documents(spark, folder, texts):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "lang"]).to_pydict()
    lang = dict(zip(table["doc_id"], table["lang"]))
    rows = by_id(queries.document_languages(spark, folder).collect(), texts)
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, texts[i] or "")))
    right = [row.lang_pred == lang[i] for i, row in rows.items() if row.held_out and lang[i] and row.lang_pred != "und"]
    assert sum(right) >= 0.9 * len(right)


def test_every_page_has_its_text(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"]).to_pydict()
    rows = queries.page_texts(spark, folder).collect()
    assert Counter((row.page_id, row.url) for row in rows) == Counter(zip(pages["page_id"], pages["url"]))
    for row in rows:
        assert row.n_chars == len(row.text)
        assert all(line == " ".join(line.split()) != "" for line in row.text.split("\n")) or row.text == ""
