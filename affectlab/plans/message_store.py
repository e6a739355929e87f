"""A store of analysed messages from which single messages can be withdrawn for good.

The store holds the corpus, the symbol profile, the hashtag counts and the list of withdrawn messages.
Each table is a set of part folders, and a manifest names the parts in use. A change writes new parts
and then a new manifest, so readers see all of it or nothing. Deliveries and withdrawals must not run
at the same time. Superseded parts still hold withdrawn texts: ``superseded`` lists them for deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.operators import hashtags, symbols
from affectlab.runtime import list_children, materialize
from affectlab.sinks.tables import new_version_name, read_current, write_version
from affectlab.sources.dictionaries import SYMBOL_COLUMNS, SymbolLists, TextDictionaries
from affectlab.sources.messages import corpus_lines

SCHEMAS = {
    "corpus": "msg_id long, path string, line_no long, feeling string, text string, posted_at timestamp, ingested_at timestamp",
    "symbol_profile": "msg_id long, feeling string, " + ", ".join(f"{c} long" for c in SYMBOL_COLUMNS),
    "hashtag_counts": "feeling string, hashtag string, count long",
    "withdrawn": "msg_id long",
}


class MessageStore:
    """The stored tables of one corpus in ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str, dictionaries: TextDictionaries, symbol_lists: SymbolLists):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.dictionaries, self.symbol_lists = dictionaries, symbol_lists

    def parts(self) -> dict[str, list[str]]:
        """The parts in use of every table."""
        found: dict[str, list[str]] = {name: [] for name in SCHEMAS}
        manifest = read_current(self.spark, f"{self.folder}/manifest", "name string, part string")
        for r in manifest.collect() if manifest is not None else []:  # one row per stored delivery and table
            found[r.name].append(r.part)
        return found

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A stored table, or only the given parts of it."""
        used = self.parts()[name] if parts is None else parts
        if not used:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*[f"{self.folder}/{name}/{p}" for p in used])

    def _write(self, name: str, rows: DataFrame, part: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{name}/{part}")

    def _commit(self, parts: dict[str, list[str]]) -> None:
        rows = [(name, part) for name, used in parts.items() for part in used]
        write_version(self.spark.createDataFrame(rows, "name string, part string").coalesce(1), f"{self.folder}/manifest")

    def _tags(self, corpus: DataFrame) -> DataFrame:
        return hashtags.count_hashtags(hashtags.extract_hashtags(corpus, self.dictionaries))

    def deliver(self, message_lines: DataFrame) -> None:
        """Take in message lines; messages already stored or withdrawn stay out."""
        parts, part = self.parts(), new_version_name()
        new = corpus_lines(message_lines)
        for name in ("withdrawn", "corpus"):
            if parts[name]:
                new = new.join(self.read(name, parts[name]).select("msg_id"), "msg_id", "left_anti")
        self._write("corpus", new, part)
        stored = self.read("corpus", [part])
        self._write("symbol_profile", symbols.symbol_counts(stored, self.symbol_lists, "substring"), part)
        counts = self.read("hashtag_counts", parts["hashtag_counts"]).unionByName(self._tags(stored))
        self._write("hashtag_counts", counts.groupBy("feeling", "hashtag").agg(F.sum("count").alias("count")), part)
        grown = {name: [*parts[name], part] for name in ("corpus", "symbol_profile")}
        self._commit(parts | grown | {"hashtag_counts": [part]})

    def withdraw(self, ids: DataFrame) -> None:
        """Remove the messages listed in ``ids`` (msg_id) and keep them out of later deliveries.

        The list is committed first and then applied, so that a run that stops between the two is put
        right by the next. Unknown, repeated and null ids change nothing.
        """
        parts, part = self.parts(), new_version_name()
        new = ids.select("msg_id").where(F.col("msg_id").isNotNull()).distinct()
        new = materialize(new.join(self.read("withdrawn", parts["withdrawn"]), "msg_id", "left_anti"))
        if not new.isEmpty():
            self._write("withdrawn", new, part)
            self._commit(parts | {"withdrawn": [*parts["withdrawn"], part]})
        self.apply_withdrawals()

    def apply_withdrawals(self) -> None:
        """Bring the three tables in line with the list of withdrawn messages.

        Only the parts that hold such messages are written anew, and only the removed messages are
        counted again.
        """
        parts, part = self.parts(), new_version_name()
        listed = self.read("withdrawn", parts["withdrawn"])
        source = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        gone = self.read("corpus", parts["corpus"])
        if not parts["corpus"]:
            return
        gone = materialize(gone.select("msg_id", "feeling", "text", F.url_decode(source).alias("part")).join(listed, "msg_id", "left_semi"))
        hit = {r.part for r in gone.select("part").distinct().collect()}  # names of deliveries
        if not hit:
            return
        changed = dict(parts)
        for name in ("corpus", "symbol_profile"):
            self._write(name, self.read(name, sorted(hit)).join(listed, "msg_id", "left_anti"), part)
            changed[name] = [p for p in parts[name] if p not in hit] + [part]
        removed = self._tags(gone).withColumnRenamed("count", "less")
        counts = self.read("hashtag_counts", parts["hashtag_counts"]).join(removed, ["feeling", "hashtag"], "left")
        left = F.col("count") - F.coalesce("less", F.lit(0))
        self._write("hashtag_counts", counts.select("feeling", "hashtag", left.alias("count")).where("count > 0"), part)
        self._commit(changed | {"hashtag_counts": [part]})

    def superseded(self) -> list[str]:
        """Folders of parts that are no longer, or never came, into use."""
        used = self.parts()
        return [f"{self.folder}/{name}/{p}" for name in SCHEMAS for p in list_children(self.spark, f"{self.folder}/{name}") if p not in used[name]]
