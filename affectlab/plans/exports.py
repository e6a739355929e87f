"""Jobs that store results: the consolidated lexicon, its exports, the message corpus
and the message analysis tables.

Stored tables live below the shared folder named by ``spark.checkpoint.dir`` (see
``affectlab.runtime``) unless the caller passes a folder. Every write goes to a folder
the job creates in the same run, or appends to a table, so no job deletes output it
did not make itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affectlab.operators import hashtags, shapes, symbols
from affectlab.operators.lexicon import build_lexicon, lexicon_tokens, single_words
from affectlab.runtime import materialize, new_run_dir, path_exists
from affectlab.sinks import files, jdbc
from affectlab.sinks.tables import read_current, write_version
from affectlab.sources import files as raw_files
from affectlab.sources import lexicon as lex_sources
from affectlab.sources import messages as msg_sources
from affectlab.sources.dictionaries import load_symbol_lists, load_text_dictionaries
from affectlab.sources.tables import Tables

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("feeling", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("lexical_resource", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("total", T.LongType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("FEELING", T.StringType()),
        T.StructField(
            "lemmas",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("LEMMA", T.StringType()),
                        T.StructField("PERCENTAGE", T.DoubleType()),
                        T.StructField(
                            "lexicalRes",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("LEXICAL_RESOURCE", T.StringType()),
                                        T.StructField("count", T.DoubleType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


# ---------------------------------------------------------------- lexicon store


def store_lexicon(
    spark: SparkSession, word_list_lines: DataFrame, score_lines: DataFrame, store_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Consolidate the lexicon and store it, with the unparsable score lines set aside.

    Writes ``<store>/lexicon`` (a new version replacing the previous one) and
    ``<store>/score_line_rejects``; returns both as read back from storage, so later
    steps reuse the stored rows instead of recomputing them.
    """
    rejects_path = write_version(lex_sources.score_line_rejects(score_lines), f"{store_dir}/score_line_rejects")
    lexicon = build_lexicon(lex_sources.lexicon_scan(word_list_lines), lex_sources.score_scan(score_lines))
    lexicon_path = write_version(lexicon, f"{store_dir}/lexicon")
    return spark.read.schema(LEXICON_SCHEMA).parquet(lexicon_path), spark.read.parquet(rejects_path)


def lexicon_consolidation(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Build and store the consolidated lexicon; returns the stored rows."""
    t = Tables(spark, root)
    store = store_dir or new_run_dir(spark, "lexicon_store")
    lexicon, _ = store_lexicon(spark, t.word_list_lines(), t.score_lines(), store)
    return lexicon


def _stored_lexicon(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, str]:
    run = new_run_dir(spark, job)
    return lexicon_consolidation(spark, root, f"{run}/store"), run


def lexicon_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the lexicon as one headerless CSV part file and read it back."""
    lexicon, run = _stored_lexicon(spark, root, "lexicon_csv_export")
    target = folder or f"{run}/csv"
    files.write_csv(lexicon, target, single_file=True)
    return files.read_csv(spark, target, LEXICON_SCHEMA)


def lexicon_document_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per emotion from the executors; returns the documents read back."""
    lexicon, run = _stored_lexicon(spark, root, "lexicon_document_export")
    target = folder or f"{run}/documents"
    files.write_documents(shapes.lexicon_documents(lexicon), target)
    return files.read_documents(spark, target, DOCUMENT_SCHEMA)


def lexicon_document_store_export(
    spark: SparkSession,
    root: str,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
    max_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add the lexicon's emotion documents to a document store, through any Spark connector.

    ``connector`` is the connector's format name, and ``options`` tells it the target and whatever else it
    needs; without them, compressed JSON Lines files are written to a new folder. No document exceeds ``max_bytes``.
    Returns the documents of this run, one row per resource value: read back from a new folder, or else
    from the copy that was handed to the connector, since a store may hold documents of earlier runs.
    """
    lexicon, run = _stored_lexicon(spark, root, "lexicon_document_store_export")
    path = f"{run}/outgoing"
    shapes.packed_documents(lexicon, max_bytes).write.mode("errorifexists").parquet(path)
    outgoing = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    if connector is None:
        files.write_documents(outgoing, f"{run}/documents", compression="gzip")
        written = files.read_documents(spark, f"{run}/documents", DOCUMENT_SCHEMA)
    else:
        outgoing.write.format(connector).options(**(options or {})).mode("append").save()
        written = outgoing
    flat = shapes.flatten_documents(written)
    return flat.select(
        F.col("feeling").alias("FEELING"),
        F.col("lemma").alias("LEMMA"),
        F.col("percentage").alias("PERCENTAGE"),
        F.col("lexical_resource").alias("LEXICAL_RESOURCE"),
        F.col("value").alias("count"),
    )


def embedded_derby(run_dir: str) -> tuple[str, dict[str, str]]:
    """An in-process Derby database in ``run_dir`` (no server, no port)."""
    return f"jdbc:derby:{run_dir}/derby;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


# Connections open to the database at once.
CONNECTIONS = 10

DEFAULT_RELATION_TABLES = {"feeling": "LEXICON_FEELING", "lemma": "LEXICON_LEMMA", "resource": "LEXICON_RESOURCE"}


def write_relational(
    lexicon: DataFrame, url: str, tables: Mapping[str, str], properties: Mapping[str, str]
) -> list[tuple[str, int]]:
    """Append the three relations of ``lexicon`` to three tables; returns rows written."""
    written = []
    for name, (project, _keys) in shapes.RELATIONS.items():
        relation = materialize(project(lexicon))
        jdbc.append_jdbc(relation, url, tables[name], properties, partitions=CONNECTIONS)
        written.append((name, relation.count()))
    return written


def lexicon_relational_export(
    spark: SparkSession,
    root: str,
    url: str | None = None,
    tables: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append feelings, lemmas and resource values to a database given by the caller.

    The lexicon is computed once and stored; the three relations are projected from
    the stored rows. Without a connection, an embedded Derby database in a fresh run
    folder is used.
    """
    lexicon, run = _stored_lexicon(spark, root, "lexicon_relational_export")
    if url is None:
        url, properties = embedded_derby(run)
    written = write_relational(lexicon, url, tables or DEFAULT_RELATION_TABLES, properties or {})
    return spark.createDataFrame(written, "table_name string, rows bigint")


# ------------------------------------------------------------ relational upsert


def upsert(spark: SparkSession, table_dir: str, incoming: DataFrame, keys: tuple[str, ...]) -> dict[str, int]:
    """Merge ``incoming`` into a versioned table on its natural ``keys``.

    New keys are inserted, changed non-key values updated, and keys missing from
    ``incoming`` deleted. The merge is a full outer join on the keys; the result is
    written as a new version and the change counts are returned.
    """
    values = [c for c in incoming.columns if c not in keys]
    current = read_current(spark, table_dir)
    if current is None:
        write_version(incoming, table_dir)
        return {"inserted": incoming.count(), "updated": 0, "deleted": 0}
    old = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values]).withColumn("_in_old", F.lit(True))
    new = incoming.withColumn("_in_new", F.lit(True))
    merged = new.join(old, list(keys), "full_outer")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    action = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(changed, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    staged = merged.withColumn("_action", action)
    version = write_version(staged.select(*incoming.columns, "_action"), table_dir + "_changes")
    changes = spark.read.parquet(version)
    write_version(changes.where(F.col("_action") != "delete").select(*incoming.columns), table_dir)
    stats = {r["_action"]: r["n"] for r in changes.groupBy("_action").agg(F.count("*").alias("n")).collect()}
    return {
        "inserted": int(stats.get("insert", 0)),
        "updated": int(stats.get("update", 0)),
        "deleted": int(stats.get("delete", 0)),
    }


def upsert_relations(spark: SparkSession, lexicon: DataFrame, store_dir: str) -> dict[str, dict[str, int]]:
    return {
        name: upsert(spark, f"{store_dir}/{name}", project(lexicon), keys)
        for name, (project, keys) in shapes.RELATIONS.items()
    }


def lexicon_relational_upsert(spark: SparkSession, root: str, store_dir: str | None = None, runs: int = 1) -> DataFrame:
    """Keep the three relations current by upsert; returns the stored lemma relation.

    The registered job runs the upsert ``runs`` times over the same input to show that
    reruns leave the stored relations unchanged.
    """
    lexicon, run = _stored_lexicon(spark, root, "lexicon_relational_upsert")
    store = store_dir or f"{run}/relations"
    for _ in range(runs):
        upsert_relations(spark, lexicon, store)
    return read_current(spark, f"{store}/lemma")


# ---------------------------------------------------------------- message corpus


def ingest_messages(spark: SparkSession, message_lines: DataFrame, store_dir: str) -> dict[str, str]:
    """Append newly seen messages to ``<store>/corpus`` and rejects to ``<store>/quarantine``.

    A message already in the corpus is not appended again (anti-join on msg_id), and a
    rejected delivery already quarantined is not quarantined again, so reruns over the
    same input change nothing.
    """
    corpus_dir, quarantine_dir = f"{store_dir}/corpus", f"{store_dir}/quarantine"
    corpus = msg_sources.corpus_lines(message_lines)
    rejects = msg_sources.message_rejects(message_lines)
    if path_exists(spark, f"{corpus_dir}/_SUCCESS"):
        corpus = corpus.join(spark.read.parquet(corpus_dir).select("msg_id"), "msg_id", "left_anti")
    if path_exists(spark, f"{quarantine_dir}/_SUCCESS"):
        seen = spark.read.parquet(quarantine_dir).select("msg_id", "path", "line_no", "ingested_at")
        rejects = rejects.join(seen, ["msg_id", "path", "line_no", "ingested_at"], "left_anti")
    rejects.write.mode("append").parquet(quarantine_dir)
    corpus.write.mode("append").parquet(corpus_dir)
    return {"corpus": corpus_dir, "quarantine": quarantine_dir}


def message_ingest(spark: SparkSession, root: str, store_dir: str | None = None, runs: int = 1) -> DataFrame:
    """Ingest the message lines into a stored corpus (run ``runs`` times); returns the corpus."""
    store = store_dir or new_run_dir(spark, "message_ingest")
    lines = Tables(spark, root).message_lines()
    paths = {}
    for _ in range(runs):
        paths = ingest_messages(spark, lines, store)
    return spark.read.parquet(paths["corpus"]).select(*msg_sources.CORPUS_COLUMNS)


def load_message_files(spark: SparkSession, folders: Sequence[str], store_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load raw message files from several folders into one stored corpus.

    Writes and returns ``corpus`` (msg_id, path, feeling, text), a row per line of every labelled file, and
    ``files_without_label`` (path, bytes), the files left out. ``msg_id`` is unique within this load.
    """
    store = store_dir or new_run_dir(spark, "message_files")
    left_out = write_version(raw_files.files_without_label(spark, folders), f"{store}/files_without_label")
    lines = raw_files.read_message_files(spark, folders).where(F.col("feeling").isNotNull())
    corpus = write_version(lines.select(F.monotonically_increasing_id().alias("msg_id"), "*"), f"{store}/corpus")
    return spark.read.parquet(corpus), spark.read.parquet(left_out)


# -------------------------------------------------------------- message analysis


def analyze_messages(spark: SparkSession, t: Tables, out_dir: str) -> dict[str, str]:
    """Symbol profile of the raw text and hashtag counts of the cleaned text, stored.

    Writes ``rejects`` (rows without a label), ``symbol_profile`` (one row per accepted
    message) and ``hashtag_counts``; returns their folders.
    """
    dicts = load_text_dictionaries(t.text_dictionaries())
    symbol_lists = load_symbol_lists(t.emoji_list_lines(), dicts)
    lines = t.message_lines()
    paths = {name: f"{out_dir}/{name}" for name in ("rejects", "symbol_profile", "hashtag_counts")}
    msg_sources.message_rejects(lines).write.mode("errorifexists").parquet(paths["rejects"])
    corpus_path = f"{out_dir}/corpus"
    msg_sources.corpus_lines(lines).write.mode("errorifexists").parquet(corpus_path)
    corpus = spark.read.parquet(corpus_path)
    symbols.symbol_counts(corpus, symbol_lists, "substring").write.mode("errorifexists").parquet(
        paths["symbol_profile"]
    )
    counts = hashtags.count_hashtags(hashtags.extract_hashtags(corpus, dicts))
    counts.write.mode("errorifexists").parquet(paths["hashtag_counts"])
    return paths


def message_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    paths = analyze_messages(spark, Tables(spark, root), out_dir or new_run_dir(spark, "message_analysis"))
    return spark.read.parquet(paths["hashtag_counts"])


# ------------------------------------------------------- incremental lexicon refresh
#
# Layout of a refreshable store (nothing is ever rewritten or deleted):
#   word_deliveries/d=<seq>/    the word-list lines of one delivery
#   score_deliveries/d=<seq>/   the score lines of one delivery
#   lexicon/d=<seq>/            the lexicon rows of the emotions recomputed by a delivery
#   manifest/d=<seq>/           the emotions recomputed by that delivery (possibly to nothing)
# The current version of a file is its latest delivery; the current rows of an emotion
# are those of the latest delivery that recomputed it.

_EMPTY_LINES = "path string, line_no bigint, line string"


def _committed(spark: SparkSession, store_dir: str) -> set[str]:
    """Sequence numbers of the deliveries whose manifest was written (the commit mark)."""
    from affectlab.runtime import list_children

    folder = f"{store_dir}/manifest"
    return {n[2:] for n in list_children(spark, folder) if n.startswith("d=") and path_exists(spark, f"{folder}/{n}/_SUCCESS")}


def _deliveries(spark: SparkSession, folder: str, schema: str, allowed: set[str]) -> DataFrame:
    """The deliveries of a kind whose sequence number is in ``allowed``, with ``_d``."""
    from affectlab.runtime import list_children

    done = [n for n in list_children(spark, folder) if n.startswith("d=") and n[2:] in allowed]
    done = [n for n in done if path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], schema + ", _d string")
    rows = spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in done])
    return rows.withColumn("_d", F.regexp_extract(F.col("_metadata.file_path"), r"/d=([^/]+)/", 1))


def _latest_files(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of every path (a later delivery replaces all lines)."""
    latest = lines.groupBy("path").agg(F.max("_d").alias("_d"))
    return lines.join(latest, ["path", "_d"], "left_semi").drop("_d")


def current_lexicon(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored lexicon: per emotion, the rows of the latest delivery that recomputed it."""
    committed = _committed(spark, store_dir)
    if not committed:
        return None
    manifest = _deliveries(spark, f"{store_dir}/manifest", "feeling string", committed)
    latest = manifest.groupBy("feeling").agg(F.max("_d").alias("d"))
    schema = T.StructType(list(LEXICON_SCHEMA.fields) + [T.StructField("d", T.StringType())])
    if not path_exists(spark, f"{store_dir}/lexicon"):
        return spark.createDataFrame([], LEXICON_SCHEMA)
    rows = spark.read.schema(schema).option("basePath", f"{store_dir}/lexicon").parquet(f"{store_dir}/lexicon")
    current = rows.join(latest, ["feeling", "d"], "left_semi")
    return current.select(*LEXICON_SCHEMA.fieldNames())


def refresh_lexicon(
    spark: SparkSession,
    store_dir: str,
    word_delivery: DataFrame | None = None,
    score_delivery: DataFrame | None = None,
) -> DataFrame:
    """Apply one delivery of whole files to the stored lexicon and return it.

    A delivered file replaces every line of its earlier version. Only the emotions the
    delivery touches are recomputed: the folders of delivered word lists, and every
    emotion holding a lemma scored by an old or new version of a delivered score
    file. The delivery writes its own lines and the recomputed emotions' rows; the rows
    of other emotions stay where they are, so the work of a delivery grows with what it
    changes, not with the whole lexicon.
    """
    from affectlab.sinks.tables import new_version_name

    seq = new_version_name()[2:]
    words_dir, scores_dir = f"{store_dir}/word_deliveries", f"{store_dir}/score_deliveries"
    committed = _committed(spark, store_dir)
    old_scores = _latest_files(_deliveries(spark, scores_dir, _EMPTY_LINES, committed))
    if word_delivery is not None:
        word_delivery.select("path", "line_no", "line").write.mode("errorifexists").parquet(f"{words_dir}/d={seq}")
    if score_delivery is not None:
        score_delivery.select("path", "line_no", "line").write.mode("errorifexists").parquet(f"{scores_dir}/d={seq}")
    visible = committed | {seq}
    words = _latest_files(_deliveries(spark, words_dir, _EMPTY_LINES, visible))
    scores = _latest_files(_deliveries(spark, scores_dir, _EMPTY_LINES, visible))
    scanned = lex_sources.lexicon_scan(words)

    touched = []
    if word_delivery is not None:
        touched.append(lex_sources.lexicon_scan(word_delivery).select("feeling"))
    if score_delivery is not None:
        changed_paths = score_delivery.select("path").distinct()
        versions = score_delivery.select("path", "line_no", "line").unionByName(
            old_scores.join(changed_paths, "path", "left_semi")
        )
        scored = lex_sources.score_scan(versions).select("lemma").distinct()
        lemmas = single_words(lexicon_tokens(scanned)).select("feeling", "lemma")
        touched.append(lemmas.join(scored, "lemma", "left_semi").select("feeling"))
    affected = spark.createDataFrame([], "feeling string")
    for part in touched:
        affected = affected.unionByName(part)
    affected = materialize(affected.distinct())
    recomputed = build_lexicon(scanned.join(affected, "feeling", "left_semi"), lex_sources.score_scan(scores))
    # no folder per emotion: Spark would sort all rows of a task by emotion before it writes them
    recomputed.write.mode("errorifexists").parquet(f"{store_dir}/lexicon/d={seq}")
    # the manifest is written last: it marks the delivery as committed
    affected.write.mode("errorifexists").parquet(f"{store_dir}/manifest/d={seq}")
    return current_lexicon(spark, store_dir)
