"""Corpus operators where workers can't import the package, and texts that tokenizers choke on."""

import os
import subprocess
import sys
import tempfile

import tiktoken

from ledgerline.llm.token_totals import PATTERN, count_tokens

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Only the driver process finds the package; its workers start without it.
RUN = """
import sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from ledgerline.llm.chat_tree import pack_conversations, read_conversations
from ledgerline.llm.html_text import Weights, extract_text
from ledgerline.llm.jaccard_join import near_duplicate_groups
from ledgerline.llm.resampling import importance_scores
from ledgerline.llm.whitening import fit_whitening
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "A b c d e f g")], "doc_id long, text string")
found = [
    near_duplicate_groups(docs).agg(F.max("component_id")).first()[0],
    importance_scores(docs, docs).count(),
    fit_whitening(spark.createDataFrame([([0.1, 0.2],), ([0.3, 0.1],)], "embedding array<float>"), 2).n,
    read_conversations(pack_conversations(docs.selectExpr("doc_id as conv_id", "0 as turn", "'user' as role", "text"))).count(),
    docs.select(extract_text(F.col("text"), Weights())).count(),
]
print("FOUND", found)
"""


def test_worker_code_travels_with_the_tasks():
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", RUN, REPO], cwd=tempfile.mkdtemp(prefix="cwd-"), env=environment, capture_output=True, text=True, timeout=300)
    assert "FOUND [1, 2, 2, 2, 2]" in done.stdout, done.stderr[-2000:]


def test_long_blanks_are_counted_like_short_ones():
    ranks = {bytes([i]): i for i in range(256)}
    for piece in (b"  ", b"    ", b"\n\n", b" a", b"    " * 2):
        ranks[piece] = len(ranks)
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a" + " " * n + end for n in (1, 5, 6, 7, 8, 30) for end in ("", "a", "\nb", "!", "\x1fa")] + [" \n" * 9 + "a", "　" * 7 + "a  a", " " * 9]
    for text in texts:
        assert count_tokens(encoding, text, longest_blank=6) == len(encoding.encode_ordinary(text))
    # 2,000,000 blanks before a word: all but one make tokens of eight.
    assert count_tokens(encoding, " " * 2_000_001 + "a") == 250_001
