"""Removes runs of lines that a corpus repeats.

Each text is cut into chunks of lines where its content says so: a rolling hash
over neighbouring lines marks a boundary wherever it is smaller than before and
after. Lines added or removed elsewhere don't move such boundaries, so a passage
pasted into another text is cut in the same way there, and one hash settles each
chunk inside it. Short passages and the ends of long ones share chunks with the
lines around them; every two neighbouring lines outside repeated chunks are
therefore looked up too. Neighbouring finds are merged into runs, whose bytes are
compared with their first place before they are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.tables import stored

# Words of a run from which on it is a passage of its own. Closing brackets,
# headings and the like recur next to each other without being copied.
MIN_WORDS = 20
_WORD = r"[^ \t-\r]+"


def line_chunks(docs: DataFrame) -> DataFrame:
    """_doc, _text (a hash of the whole text), start, n and chunk for every run
    of two or more lines that the content sets apart, and ``pairs``, the hash of
    each of its lines with the line after it."""
    lines = (docs.where(F.col("text").contains("\n"))
             .select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"),
                     F.split("text", "\n").alias("lines"))
             .withColumn("hashes", F.transform("lines", lambda x: F.xxhash64(x))))
    rolled = lines.withColumn("rolled", F.zip_with(
        F.slice("hashes", 1, F.size("hashes") - 1), F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.xxhash64(a, b)))
    # rolled[i] covers lines i and i + 1; a chunk may start at line i from 2 on
    # and leaves two lines at least behind it.
    n = F.size("lines")
    lowest = F.filter(F.sequence(F.lit(2), n - 2), lambda i: (
        F.get("rolled", i - 1) < F.get("rolled", i - 2)) & (F.get("rolled", i - 1) < F.get("rolled", i)))
    cut = (rolled.withColumn("inner", F.when(n >= 4, lowest).otherwise(F.array().cast("array<int>")))
           .select("_doc", "_text", "lines", "rolled", F.concat(F.array(F.lit(0)), "inner").alias("starts"),
                   F.concat("inner", F.array(n)).alias("ends")))
    runs = F.zip_with("starts", "ends", lambda a, b: F.struct(
        a.alias("start"), (b - a).alias("n"), F.array_join(F.slice("lines", a + 1, b - a), "\n").alias("chunk"),
        F.slice("rolled", a + 1, b - a).alias("pairs")))
    return cut.select("_doc", "_text", F.explode(runs).alias("r")).select("_doc", "_text", "r.*")


def _with_first(pieces: DataFrame) -> DataFrame:
    """Adds ``first``, the first place of an equal hash, or null where a piece
    is the first itself or overlaps it."""
    place = F.struct("_doc", "_text", "start")
    first = (pieces.select("hash", place.alias("place")).groupBy("hash")
             .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
             .select("hash", "first"))
    same_text = F.col("_doc").eqNullSafe(F.col("first._doc")) & (F.col("_text") == F.col("first._text"))
    later = ~same_text | (F.col("start") >= F.col("first.start") + F.col("n"))
    return pieces.join(first, "hash", "left").withColumn("first", F.when(later, F.col("first")))


def _merged(runs: DataFrame, *keys: str) -> DataFrame:
    """``keys``, start and n of the runs, those that touch or overlap joined."""
    ordered = Window.partitionBy(*keys).orderBy("start", "n")
    reached = F.max(F.col("start") + F.col("n")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    return (runs.withColumn("reached", reached).withColumn("run", F.sum(opens).over(ordered))
            .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n")).alias("end"))
            .select(*keys, "start", (F.col("end") - F.col("start")).alias("n")))


def run_candidates(docs: DataFrame) -> DataFrame:
    """Runs of lines whose hashes stand earlier too: _doc, _text, start, n and ``first``, that earlier place."""
    chunks = stored(_with_first(line_chunks(docs).withColumn("hash", F.xxhash64("chunk")).drop("chunk")), "line-chunks")
    # Of a repeated chunk, only its last line with the one after it is still open.
    inside = F.col("first").isNotNull() & (F.col("at") < F.col("n") - 1)
    pairs = (chunks.select("_doc", "_text", "start", "n", "first", F.posexplode("pairs").alias("at", "hash")).where(~inside)
             .select("_doc", "_text", (F.col("start") + F.col("at")).alias("start"), F.lit(2).alias("n"), "hash"))
    columns = ["_doc", "_text", "start", "n", "first"]
    found = (chunks.select(columns).union(_with_first(pairs).select(columns)).where("first IS NOT NULL")
             .select("_doc", "_text", "start", "n", F.col("first._doc").alias("_from"), F.col("first._text").alias("_from_text"),
                     (F.col("first.start") - F.col("start")).alias("shift")))
    return stored(_merged(found, "_doc", "_text", "_from", "_from_text", "shift").select(
        "_doc", "_text", "start", "n",
        F.struct(F.col("_from").alias("_doc"), F.col("_from_text").alias("_text"),
                 (F.col("start") + F.col("shift")).alias("start"), "n").alias("first")), "run-candidates")


def _with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with ``_runs``, the lines to remove, and ``_places``, the lines to
    compare: those of every run and of its first place. The texts are shuffled
    here and nowhere else."""
    place = F.struct("start", "n", "first")
    firsts = runs.select("first.*", F.lit(None).cast(runs.schema["first"].dataType).alias("first")).distinct()
    places = runs.union(firsts).select("_doc", "_text", place.alias("place"))
    gone = _merged(runs, "_doc", "_text").select("_doc", "_text", F.struct("start", "n").alias("gone"))
    by_doc = (places.unionByName(gone, allowMissingColumns=True).groupBy("_doc", "_text")
              .agg(F.array_sort(F.collect_list("gone")).alias("_runs"), F.collect_list("place").alias("_places")))
    return stored(docs.join(by_doc, _same_text(docs), "left").drop("_doc"), "texts-with-runs")


def _corrected(texts: DataFrame) -> DataFrame:
    """_doc, _text and the right ``_corrected`` runs of texts in which a run has
    the hash of its first place but other bytes. There are hardly ever any."""
    lines = texts.where("_places IS NOT NULL").select(
        F.col("doc_id").alias("_doc"), "_text", F.split("text", "\n").alias("lines"), "_places")
    cut = F.transform("_places", lambda x: F.struct(
        x["start"].alias("start"), x["n"].alias("n"), x["first"].alias("first"),
        F.array_join(F.slice("lines", x["start"] + 1, x["n"]), "\n").alias("bytes")))
    sides = stored(lines.select("_doc", "_text", F.explode(cut).alias("r")).select("_doc", "_text", "r.*"), "run-lines")
    place = F.struct("_doc", "_text", "start", "n")
    kept = (sides.where("first IS NULL").select(F.xxhash64(place).alias("to"), place.alias("kept"), F.col("bytes").alias("kept_bytes"))
            .distinct())
    checked = stored(sides.where("first IS NOT NULL").withColumn("to", F.xxhash64("first")).join(kept, "to")
                     .where(F.col("first").eqNullSafe(F.col("kept")))
                     .select("_doc", "_text", "start", "n", (F.col("bytes") == F.col("kept_bytes")).alias("same")), "checked-runs")
    wrong = checked.where("NOT same").select(F.struct("_doc", "_text").alias("wrong")).distinct()
    # A run without lines removes nothing.
    right = (checked.join(wrong, F.struct("_doc", "_text").eqNullSafe(F.col("wrong")), "left_semi")
             .withColumn("n", F.when(F.col("same"), F.col("n")).otherwise(0)))
    return stored(_merged(right, "_doc", "_text").groupBy("_doc", "_text")
                  .agg(F.array_sort(F.collect_list(F.struct("start", "n"))).alias("_corrected")), "corrected-runs")


def _same_text(docs: DataFrame) -> Column:
    return docs.doc_id.eqNullSafe(F.col("_doc")) & (F.xxhash64(docs.text) == F.col("_text"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with repeated runs of two or more lines
    and at least ``min_words`` words taken out of ``text``, and ``removed_lines``
    and ``removed_words``, how much that was.

    A run goes where an earlier place (smaller doc_id, then line) has the same
    lines, so the first place of every line keeps it. Null, empty and one-line
    texts and shorter runs stay as they are; a text that held nothing but
    repeated runs becomes empty. Rows equal in doc_id and text are one
    document and stay alike. Earlier columns of these two names are replaced.
    """
    texts = _with_runs(docs, run_candidates(docs))
    corrected = _corrected(texts)
    columns = [c for c in docs.columns if c not in ("text", "removed_lines", "removed_words")]
    split = (texts.join(corrected, texts.doc_id.eqNullSafe(corrected["_doc"]) & (texts["_text"] == corrected["_text"]), "left")
             .withColumn("_runs", F.coalesce("_corrected", "_runs"))
             .withColumn("_runs", F.when(F.size("_runs") > 0, F.col("_runs")))
             .withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("text", "\n")))
             .withColumn("_out", F.filter(F.transform("_runs", lambda x: F.struct(
                 x["start"].alias("start"), x["n"].alias("n"), F.regexp_count(F.array_join(
                     F.slice("_lines", x["start"] + 1, x["n"]), "\n"), F.lit(_WORD)).alias("words"))),
                 lambda x: x["words"] >= min_words)))
    # What stays lies between the end of one removed run and the start of the next.
    none = [F.lit(0).alias("n"), F.lit(0).alias("words")]
    nothing, end = F.struct(F.lit(0).alias("start"), *none), F.struct(F.size("_lines").alias("start"), *none)
    gaps = F.zip_with(F.concat(F.array(nothing), "_out"), F.concat("_out", F.array(end)), lambda a, b: F.slice(
        "_lines", a["start"] + a["n"] + 1, b["start"] - a["start"] - a["n"]))
    text = F.when(F.col("_out").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(gaps), "\n"))
    removed = [F.coalesce(F.aggregate(F.col("_out")[part], F.lit(0), lambda a, b: a + b), F.lit(0)).alias(name)
               for part, name in (("n", "removed_lines"), ("words", "removed_words"))]
    return split.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns
                          if c in columns or c == "text"], *removed)


def without_repeated_lines(docs: DataFrame, copied: int = 80) -> DataFrame:
    """``docs`` with repeated runs of lines taken out of the texts. A document
    of which at least ``copied`` percent of the words were repeated is a near copy
    of earlier ones; it goes as a whole, so that no leftovers of it remain."""
    cleaned = drop_repeated_lines(docs)
    left = F.regexp_count("text", F.lit(_WORD))
    near_copy = (F.col("removed_words") > 0) & (
        (100 - copied) * F.col("removed_words") >= copied * left)
    return cleaned.where(~near_copy | F.col("text").isNull()).drop("removed_lines", "removed_words")
