import collections
import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadstar.llm.token_alignment import PerfectHash, TokenizerPair, compare_tokenizers


def brute_force(rows):
    """The same figures with plain loops and both tokenizer libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    sizes = TokenizerPair.default()
    found, counts = [], collections.Counter()
    for doc_id, text in rows:
        whole = f" {text}".encode()
        a = bpe.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(sizes.a_bytes[i] for i in a) != whole or b"".join(sizes.b_bytes[i] for i in b) != whole:
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, x, y = [a[i]], [b[j]], len(sizes.a_bytes[a[i]]), len(sizes.b_bytes[b[j]])
            while x != y:
                if x < y:
                    i += 1
                    left.append(a[i])
                    x += len(sizes.a_bytes[a[i]])
                else:
                    j += 1
                    right.append(b[j])
                    y += len(sizes.b_bytes[b[j]])
            groups.append((left, right))
            i, j = i + 1, j + 1
        links = collections.Counter((x, y) for left, right in groups for x in left for y in right)
        counts.update(links.keys())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return collections.Counter(
        (doc_id, n_a, n_b, n_groups, links.total(), sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()), digest)
        for doc_id, n_a, n_b, n_groups, links, digest in found
    )


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.default()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_equals_brute_force(spark, data_dir, tokenizers, folder):
    path = os.path.join(data_dir, folder, "documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(path).to_pylist()]
    assert collections.Counter(map(tuple, compare_tokenizers(spark.read.parquet(path), tokenizers).collect())) == brute_force(rows)


def test_odd_texts_in_shares(spark, tokenizers):
    rng = random.Random(3)
    signs = ["a", "Z", " ", "  ", "\n", "\t", "\r", "\0", "'s", "é", "ä", "中文", "🙂", "▁", "<s>", "<0x41>", "<|endoftext|>", "　", " ", "ﬁ", "é", "12", "-", "the ", "tion"]
    rows = [(i, "".join(rng.choice(signs) for _ in range(rng.randint(1, 40)))) for i in range(300)]
    rows += [(1, None), (2, ""), (None, "the end"), (3, " "), (3, "x" * 5000), (3, "x" * 5000), (4, " " * 3000 + "🙂" * 500), (5, "the end " * 2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a", F.lit("another column"))
    expected = brute_force(rows)
    assert collections.Counter(map(tuple, compare_tokenizers(table, tokenizers).collect())) == expected
    assert collections.Counter(map(tuple, compare_tokenizers(table, tokenizers, share_pairs=200).collect())) == expected


def test_empty_table(spark, tokenizers):
    assert not compare_tokenizers(spark.createDataFrame([], "doc_id long, text string"), tokenizers).collect()


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 65, 100_000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).choice(1 << 40, n, replace=False).astype(np.uint64)
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(n))
