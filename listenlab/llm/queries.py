"""Jobs over a folder of tables: each applies one operator to a whole table and returns
its result in a few plain columns, with digests in place of texts.

Every job takes ``(spark, tables_dir)``; the folder holds ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listenlab.llm import alignment, chat, decontamination, licenses, packing, pii, quality, secrets, sharding, simhash, substrings, toxicity
from listenlab.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with the verdict by its language's threshold."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_on(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model, "text").alias("score"), toxicity.threshold(model).alias("threshold"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= F.col("threshold")).alias("toxic")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: places of the base phrases, labels, and the best match's share
    of unedited characters as ``score``; ``spans`` are in the text's characters."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", licenses.notices("text").alias("n")).select("doc_id", "n.*")
    base = F.filter("found", lambda f: f["phrase"])
    labels = [F.array_join(F.array_sort(F.array_distinct(found["label"])), ",") for found in (base, F.col("found"))]
    quality_of = F.transform("found", lambda f: F.greatest(F.lit(0.0), 1 - f["edits"] / F.greatest(f["end"] - f["start"], F.lit(1))))
    return docs.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
                       F.array_max(base["first_word"]).alias("last_word"), labels[0].alias("base_labels"), labels[1].alias("labels"),
                       F.coalesce(F.array_max(quality_of), F.lit(0.0)).alias("score"),
                       F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["label"], f["start"], f["end"], f["edits"])), ",").alias("spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss texts back from the output."""
    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, n_turns long")
    def read_back(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(formatted, starts, ends):
            turns = chat.read_markup(text)
            loss = "".join(chat.unescape(text[i:j]) for i, j in zip(a, b))
            rows.append((_sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), _sha256(loss), len(turns)))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256", "n_turns"])

    done = chat.format_conversations(conversations)
    return (done.select("conv_id", read_back("formatted", "loss_mask.start", "loss_mask.end").alias("r"), F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_at")
            .select("conv_id", "r.n_turns", "r.turns_sha256", "r.loss_chars", "r.loss_sha256", "formatted_chars", "rewrites_at"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _spans_as_text(docs: DataFrame, known: list[str]) -> DataFrame:
    """``docs(doc_id, found)`` with counts and a digest of the spans of ``known`` kinds,
    and all spans as text."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("found", lambda s: s["kind"].isin(known))
    return docs.select("doc_id", *map(of_kind, known), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    return _spans_as_text(docs, [name for name, *_ in secrets.FORMS])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the kinds that need no context, and all
    spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    return _spans_as_text(docs, list(pii.ALWAYS))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is kept: it has 50 words or more,
    half of them at most in repeated runs, and is no outlier."""
    judged = quality.flag_outliers(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~F.col("outlier")).alias("kept"), "distance")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items they hold."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_items_held(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold four fifths or more of a whole benchmark item, in place."""
    return decontamination.held_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of about equal bytes."""
    placed = sharding.shard_by_size(read_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document: common groups as a digest, and links between
    tokens that end together, with how usual these are in all documents."""
    found = alignment.align(read_table(spark, tables_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.with_pair_counts(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
