"""Jobs that run the corpus operators on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from tillflow.llm import corpus, sharding, url_filter
from tillflow.llm.decontamination import flag_contaminated
from tillflow.llm.expressions import coalesce_empty
from tillflow.llm.fingerprints import fingerprint_documents
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.near_duplicates import find_near_duplicate_groups
from tillflow.llm.packing import pack_pieces, build_sequences
from tillflow.llm.page_differencing import extract_main_text
from tillflow.llm.quality import QualityModel
from tillflow.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tillflow.llm.toxicity import ToxicityModel
from tillflow.llm.training import in_fold
from tillflow.llm.url_filter import UrlRule

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0

# Per classifier: (held-out fold, number of folds) and the decision threshold.
QUALITY_FOLD, MIN_QUALITY = (2, 4), 0.7
TOXICITY_FOLD, MIN_TOXICITY = (0, 5), 0.5

NUM_SHARDS = 16

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    "adult porn xxx bets casino poker pills viagra ads malware spam".split()
)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, without its token ids."""
    pieces = build_document_pieces(corpus.read(spark, corpus_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all documents as packed sequences of token ids."""
    pieces = build_document_pieces(corpus.read(spark, corpus_dir, "documents"))
    return build_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces and add a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability, prediction and held-out flag."""
    docs = corpus.read(spark, corpus_dir, "documents")
    scored_docs = train_quality_model(docs, corpus_dir).score(docs)
    return scored_docs.select(*_prediction_columns(QUALITY_FOLD, MIN_QUALITY))


def train_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs``, excluding labels in the held-out fold."""
    labels = corpus.read(docs.sparkSession, corpus_dir, "labels")
    return QualityModel.fit(docs, labels.filter(~in_fold(*QUALITY_FOLD)))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, held-out flag and passages."""
    docs = corpus.read(spark, corpus_dir, "documents")
    scored_docs = train_toxicity_model(docs, corpus_dir).score(docs)
    return scored_docs.select(
        *_prediction_columns(TOXICITY_FOLD, MIN_TOXICITY), "passages"
    )


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on ``docs``, excluding labels in the held-out fold."""
    labels = corpus.read(docs.sparkSession, corpus_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~in_fold(*TOXICITY_FOLD)))


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sketch and estimated number of distinct shingles."""
    fingerprints = fingerprint_documents(corpus.read(spark, corpus_dir, "documents"))
    return fingerprints.select("doc_id", "sketch", "n_shingles")


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    docs = corpus.read(spark, corpus_dir, "documents")
    text_bytes = coalesce_empty("text").cast("binary")
    manifest = sharding.assign_shards(docs, "doc_id", [1.0] * NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
    )
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), [1.0] * (NUM_SHARDS + 1)
    ).alias("grown_shard")
    return sharding.assign_slots(manifest, "doc_id").select(
        *manifest.columns, "slot", rebalanced_shard
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(corpus.read(spark, corpus_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_lines",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Decide whether to crawl each URL by ``URL_RULES``, falling back to mined rules."""
    pages = corpus.read(spark, corpus_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(
        url_filter.generate_seed_labels(pages, URL_RULES, BLOCKED_HOST_KEYWORDS)
    )
    classified_urls = url_filter.classify_urls(
        pages, URL_RULES, mined_rules, BLOCKED_HOST_KEYWORDS
    )
    return classified_urls.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned_docs = scan_licenses(corpus.read(spark, corpus_dir, "documents"))
    return scanned_docs.select(
        "doc_id", "license", "category", "licenses", "sentence_ids"
    )


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        corpus.read(spark, corpus_dir, "documents"), shingle_words=2
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching item."""
    docs = corpus.read(spark, corpus_dir, "documents")
    flagged_docs = flag_contaminated(docs, corpus.read(spark, corpus_dir, "benchmark"))
    return flagged_docs.select(
        "doc_id", "contaminated", "item_id", "matched_tokens", "reparameterised"
    )


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), in_fold(*fold).alias("held_out"), col("score"), predicted]
