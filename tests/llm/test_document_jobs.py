"""The jobs over a whole folder of documents: every column against plain Python."""

import hashlib
import os
import re
import struct

import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import bpe_codec, private_data, simhash_dedup, token_counts

# Made-up texts; addresses and numbers belong to nobody.
TEXTS = {
    1: None, 2: "", 3: "One two THREE four", 4: "one TWO three four", 5: "é 日本 " * 400,
    6: "Write to a.b@example.org or c@example.com, from 10.0.0.1 not 10.0.0.256.",
    7: "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +44 (0)20 7946 0000.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", "made up", 0) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    return path


def answers(job, spark, folder):
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert sorted(rows) == sorted(TEXTS)
    return rows


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_token_counts(spark, folder):
    tokenizer = library(token_counts.TOKENIZER)
    for i, r in answers(token_counts.document_token_counts, spark, folder).items():
        text = TEXTS[i] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_encoded_documents(spark, folder):
    tokenizer = library("word_bpe_49k.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, r in answers(bpe_codec.encode_documents, spark, folder).items():
        ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(decoded.encode()))


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder):
    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    groups = {i: i for i in TEXTS}
    for _ in TEXTS:
        groups = {i: min(groups[j] for j in TEXTS if (prints[i] ^ prints[j]).bit_count() <= 2) for i in TEXTS}
    assert groups[4] == 3
    for i, r in answers(simhash_dedup.near_duplicate_documents, spark, folder).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", groups[i])


def test_private_data(spark, folder):
    want = {6: [("email", "a.b@example.org"), ("email", "c@example.com"), ("ip", "10.0.0.1")],
            7: [("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946 0000")]}
    for i, r in answers(private_data.document_private_data, spark, folder).items():
        found = [(kind, TEXTS[i].index(part), part) for kind, part in want.get(i, [])]
        spans = [f"{kind}:{at}:{at + len(part)}" for kind, at, part in found]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in found) for kind in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(r.spans.split(","))
