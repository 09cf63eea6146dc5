"""Query entry points that each run one operator with standard settings on a directory of tables."""

from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tillwise.llm import (
    chat,
    classifier,
    embeddings,
    lexicon,
    licenses,
    minhash,
    packing,
    rules,
    sentence_pieces,
    substrings,
    suffixes,
)
from tillwise.llm.batches import text_column
from tillwise.llm.weak_labels import INSULTS


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_insult_lexicon(docs: DataFrame, corpus_dir: str) -> list[str]:
    """Return the built-in insults, plus any learned from `docs` if a `labels` table exists."""
    try:
        labels = read_table(docs.sparkSession, corpus_dir, "labels")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return INSULTS
    return sorted({*INSULTS, *lexicon.find_discriminative_words(docs, labels)})


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's signal counts and quality rule results for its language and source."""
    return rules.apply_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and toxicity with a classifier trained on heuristic weak labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = classifier.classify(
        docs, classifier.fit(docs, insults=load_insult_lexicon(docs, sf_dir))
    )
    return scored.select("doc_id", "score", "toxicity", "low_quality", "toxic", "kept")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence phrases and labels; `score` is the best match's containment."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_score = (size("phrases") > 0).cast("double")
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(phrase_score, array_max("notices.containment")).alias("score"),
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    labelled = minhash.near_duplicates(
        read_table(spark, sf_dir, "documents"), Fraction(85, 100)
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster at a cosine threshold of 0.9."""
    labelled = embeddings.near_duplicates(read_table(spark, sf_dir, "embeddings"))
    return labelled.select("vec_id", "n_links", "component_id", "kept")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 13-word spans; return each document's counts and a hash of the remaining text."""
    normalized_text = regexp_replace(
        "kept_text", r"(?:[\t-\r]| [ \t-\r])[ \t-\r]*", " "
    )
    return substrings.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte spans; return each document's counts and a hash of the remaining bytes."""
    n_bytes = octet_length(text_column()).cast("long")
    return suffixes.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they round-trip to its text."""
    encoded = sentence_pieces.encode(read_table(spark, sf_dir, "documents"))
    return encoded.withColumn("n_pieces", size("ids").cast("long"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text within the loss spans."""
    formatted = col("formatted")
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.DEFAULT_TEMPLATE.parse(formatted),
            "trained": chat.masked_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk within packed 2,048-token sequences."""
    return packing.pack_documents(
        read_table(spark, sf_dir, "documents"), with_ids=False
    )
