"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and is written before the next one
reads them, so a lost executor costs no finished stage:

1. languages: documents whose language can't be told are left out.
2. near duplicates: one document of each group stays.
3. benchmark passages: documents that hold any are left out, also with words reordered or a
   few changed, since an edited question still gives its answer away.
4. secrets: credentials that look live are masked in the texts.
5. tokens: the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, contamination, language, near_duplicates, secret_scan
from tillroll.llm.queries import read_table, vocabulary
from tillroll.llm.stored import stored

#: A document's language must hold at least this share of the probability.
LEAST_LANGUAGE_SCORE = 0.5


def _whole_row(docs: DataFrame):
    """All columns as one, so that a stage's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = language.learn_languages(docs, language.read_vocabulary(vocabulary("piece_bpe_32k.model")))
    found = docs.select(_whole_row(docs), language.identify(docs, model).alias("found"))
    known = (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group the document that is stored first stays. Rows are numbered in the order they are
    stored in, so repeated ids don't matter."""
    numbered = stored(docs.select(_whole_row(docs), F.monotonically_increasing_id().alias("number")), "numbered")
    texts = numbered.select("number", F.col("row.text").alias("text"))
    groups = near_duplicates.near_duplicate_groups(texts, key="number", shingle=3)
    dropped = stored(groups.where("number != component_id").select("number"), "dropped")
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    hit = stored(found.where("n_hit > 0 OR size(near_items) > 0").select(F.col("document.key").alias("hit_key"), F.col("document.text").alias("hit_text")), "contaminated")
    same = F.col("row.doc_id").eqNullSafe(F.col("hit_key")) & (F.xxhash64("row.text") == F.col("hit_text"))
    return docs.select(_whole_row(docs)).join(hit, same, "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = secret_scan.find_secrets(docs, keep_rows=True)
    text = secret_scan.masked(F.col("row.text"), F.col("live"))
    changed = found.select(F.col("row").withField("text", text).alias("row"), (F.size("live") > 0).alias("changed"))
    n_chars = F.when(F.col("changed"), F.length("row.text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return changed.select(F.col("row").withField("n_chars", n_chars).alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens``."""
    ids = byte_bpe.encode(spark, vocabulary("byte_bpe_multi_50k.tiktoken"), F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
