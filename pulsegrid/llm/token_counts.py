"""Token counts per source, language and tokenizer version, kept by signed changes.

Each batch adds documents, replaces them or deletes them. It is turned into
signed rows: what the store counted for those documents so far, negative, and
what they count now, positive. Totals are sums of signed rows, so a batch costs
its own size and never a recount of the corpus.

A batch is written under its own id and counts once its last file is in place. A
repeated commit of a finished batch changes nothing; a commit that broke off is
written again. Batches of one store are committed one after another.

A null text has no tokens; null sources and languages are groups of their own.
If a batch has a document more than once, all of its rows count together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.tables import filled
from pulsegrid.llm.tokens import count_tokens
from pulsegrid.sources.sinks import is_complete

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "chars", "tokens"]


@dataclass(frozen=True)
class TokenCounts:
    """A store of token counts below the shared folder ``path``."""

    spark: SparkSession
    path: str
    tokenizer_dir: str
    version: str

    def _committed(self, table: str) -> DataFrame | None:
        """The rows that finished batches have in ``table``."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        found = jvm.org.apache.hadoop.fs.Path(self.path, "totals")
        fs = found.getFileSystem(conf)
        names = [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []
        done = [f"{self.path}/{table}/{n}" for n in names if is_complete(self.spark, f"{self.path}/totals/{n}")]
        return self.spark.read.parquet(*done) if done else None

    def commit(self, batch_id: str, documents: DataFrame, deleted: DataFrame | None = None) -> None:
        """Count ``documents`` (doc_id, source, lang, text) and forget the ids in ``deleted``."""
        if is_complete(self.spark, f"{self.path}/totals/{batch_id}"):
            return
        text = filled("text")
        changes = documents.select("doc_id", "source", "lang", F.lit(self.version).alias("tokenizer"),
                                   F.lit(1).cast("long").alias("documents"), F.length(text).cast("long").alias("chars"),
                                   count_tokens(text, self.tokenizer_dir).alias("tokens"))
        before = self._committed("changes")
        if before is not None:
            ids = documents.select("doc_id")
            ids = (ids if deleted is None else ids.union(deleted.select("doc_id"))).distinct()
            undone = (before.join(ids, "doc_id", "left_semi").groupBy("doc_id", *GROUP)
                      .agg(*[(-F.sum(c)).alias(c) for c in SUMS]).where("documents <> 0"))
            changes = changes.unionByName(undone)
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/{batch_id}")
        (self.spark.read.parquet(f"{self.path}/changes/{batch_id}").groupBy(*GROUP)
         .agg(*[F.sum(c).alias(c) for c in SUMS])
         .write.mode("overwrite").parquet(f"{self.path}/totals/{batch_id}"))

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, chars and tokens of what the store holds now."""
        totals = self._committed("totals")
        if totals is None:
            raise ValueError(f"no batch has been committed to {self.path}")
        return (totals.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0"))
