"""Export inboxes: routing files to entities and landing them in the raw zone.

Branches drop their daily CSV exports into ``inbox/<branch>/<day>/``.  A file
is an accepted export when its name ends in ``.csv`` (case-sensitive) and its
lower-cased name contains an entity keyword; its entity is the name up to the
first dot, case kept.  Only files directly in an inbox folder count.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.rules import validate_load_date
from tidelake.session import in_parallel, work_folder

# The keywords that make a CSV file an export, one per entity.
ENTITY_KEYWORDS = ("clientes", "proveedores", "transacciones")

# CSV dialect of exports and of the raw zone: header line, comma separator,
# double-quote quoting with doubled quotes inside, white space kept.  Quoted
# values may hold line breaks, so a task reads a whole file.  Where none does,
# {"multiLine": "false"} lets many tasks read one large file.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}

#: Reader options under which a row with too few or too many fields fails the load.
STRICT = {"mode": "FAILFAST"}

#: Rows in a raw file, so that later jobs read a large load with many tasks.
RAW_FILE_ROWS = 1_000_000


def export_entity(file_name: Column) -> Column:
    """The entity a file name maps to: its text up to the first dot."""
    return F.substring_index(file_name, ".", 1)


def is_accepted_export(file_name: Column, keywords: Iterable[str] = ENTITY_KEYWORDS) -> Column:
    lowered = F.lower(file_name)
    has_keyword = F.lit(False)
    for k in keywords:
        has_keyword = has_keyword | lowered.contains(k)
    return file_name.endswith(".csv") & has_keyword


def route_exports(listing: DataFrame, depth: int = 3, keywords: Iterable[str] = ENTITY_KEYWORDS) -> DataFrame:
    """Route every file lying directly in an inbox folder ``depth`` levels deep.

    ``listing`` has a ``path`` column relative to the inbox root's parent
    (``inbox/<branch>/<day>/<name>``).  Files in deeper subfolders belong to
    no inbox and are left out.  Returns ``path, inbox, file_name, entity,
    accepted``.
    """
    parts = F.size(F.split(F.col("path"), "/"))
    direct = listing.where(parts == depth + 1)
    file_name = F.substring_index(F.col("path"), "/", -1)
    return direct.select(
        "path",
        F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1).alias("inbox"),
        file_name.alias("file_name"),
        export_entity(file_name).alias("entity"),
        is_accepted_export(file_name, keywords).alias("accepted"))


def landing_conflicts(routed: DataFrame) -> DataFrame:
    """Inboxes where two or more accepted files map to one entity (exact case)."""
    return (routed.where(F.col("accepted")).groupBy("inbox", "entity").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.array_sort(F.collect_list("file_name")).alias("file_names"))
        .where(F.col("files") >= 2))


def _utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_exports(listing: DataFrame) -> DataFrame:
    """Files written on a later UTC day than the inbox day folder they sit under."""
    day_text = F.split(F.col("path"), "/")[2]
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    late = F.datediff(_utc_date(F.col("modified_at")), day)
    return (listing.select("path", day_text.alias("load_day"), "modified_at", late.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .withColumn("days_late", F.col("days_late").cast("int")))


def inbox_day_summary(routed: DataFrame, entities: Iterable[str] = ENTITY_KEYWORDS) -> DataFrame:
    """Per inbox: files, accepted exports, which expected entity files are present."""
    entities = list(entities)
    flags = {f"has_{e}": F.bool_or(F.col("accepted") & (F.col("entity") == e)) for e in entities}
    agg = routed.groupBy("inbox").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.count_if(F.col("accepted")).cast("int").alias("accepted"),
        *[v.alias(k) for k, v in flags.items()])
    missing = sum((F.when(F.col(k), 0).otherwise(1) for k in flags), F.lit(0))
    return agg.select("inbox", F.split(F.col("inbox"), "/")[2].alias("load_day"), "files", "accepted",
                      *flags.keys(), missing.cast("int").alias("missing"))


LISTING_SCHEMA = "path string, file_name string, size_bytes bigint, modified_at timestamp"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_inbox(spark: SparkSession, inbox_dir: str | Sequence[str]) -> DataFrame:
    """The files directly in one or more inbox folders: ``path, file_name, size_bytes, modified_at``.

    Lists every file, also empty ones and names that begin with ``_`` or
    ``.``, which Spark's own readers skip.  ``path`` is complete, whatever
    form the folder was given in; file contents are not read.
    """
    rows = []
    for folder in [inbox_dir] if isinstance(inbox_dir, str) else inbox_dir:
        path, files = hadoop_path(spark, folder)
        for found in files.listStatus(path):
            if found.isFile():
                modified = dt.datetime.fromtimestamp(found.getModificationTime() / 1000, dt.timezone.utc)
                rows.append((found.getPath().toString(), found.getPath().getName(), found.getLen(), modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def route_inbox(spark: SparkSession, inbox_dir: str | Sequence[str], keywords: Iterable[str] = ENTITY_KEYWORDS) -> DataFrame:
    """Route the files directly in an inbox folder: ``path, file_name, size_bytes, entity, accepted``."""
    files = list_inbox(spark, inbox_dir)
    return files.select("path", "file_name", "size_bytes", export_entity(F.col("file_name")).alias("entity"),
                        is_accepted_export(F.col("file_name"), keywords).alias("accepted"))


class LandingConflict(ValueError):
    """Two or more accepted files in one inbox map to the same entity."""


# How Spark reports a CSV file whose header differs from the schema it was read with.
HEADER_MISMATCH_MESSAGES = ("does not conform to the schema", "CSV header is not equal to number of fields")


def is_header_mismatch(exc: BaseException) -> bool:
    text = str(exc)
    return any(m in text for m in HEADER_MISMATCH_MESSAGES)


# Characters that Spark's readers take as a pattern in a path.
_PATTERN = re.compile(r"[\\{}\[\]*?]")


def _readable(spark: SparkSession, items: list[dict]) -> list[dict]:
    """Give files that Spark's readers would hide or misread a plain name, as copies in a work folder."""
    folder = None
    for n, item in enumerate(items):
        if item["file_name"][0] in "_." or _PATTERN.search(item["file_name"]):
            folder = folder or work_folder(spark, "landing")
            source, source_files = hadoop_path(spark, item["path"])
            target, target_files = hadoop_path(spark, f"{folder}/{n}.csv")
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                source_files, source, target_files, target, False, spark.sparkContext._jsc.hadoopConfiguration())
            item["path"] = target_files.makeQualified(target).toString()
    return items


def plan_landing(spark: SparkSession, inboxes: Mapping[str, str],
                 keywords: Iterable[str] = ENTITY_KEYWORDS) -> list[dict]:
    """Accepted files of the given inboxes (``{load_date: inbox_dir}``), one per entity each.

    Raises :class:`LandingConflict` when an inbox holds two accepted files for
    one entity, empty files included.  An empty file has no header and is no
    load, so it is not landed.  The manifest has a few files per inbox.
    """
    days = {}
    for day, folder in inboxes.items():
        path, files = hadoop_path(spark, folder)
        days[files.makeQualified(path).toString()] = validate_load_date(day)
    routed = route_inbox(spark, list(inboxes.values()), keywords)
    rows = []
    for r in routed.where(F.col("accepted")).collect():
        item = r.asDict()
        item["load_date"] = days[item["path"].rsplit("/", 1)[0]]
        rows.append(item)
    seen: dict[tuple, list[str]] = {}
    for r in rows:
        seen.setdefault((r["load_date"], r["entity"]), []).append(r["file_name"])
    clashes = {k: sorted(v) for k, v in seen.items() if len(v) > 1}
    if clashes:
        raise LandingConflict(f"several accepted files map to one entity: {clashes}")
    return _readable(spark, sorted((r for r in rows if r["size_bytes"]), key=lambda r: (r["entity"], r["load_date"])))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """One CSV export with every column as text, names from its own header."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_checked_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     options: Mapping[str, str] = {}) -> DataFrame:
    """CSV files whose headers must all equal ``columns``; a file that differs fails the read."""
    return (spark.read.schema(text_schema(columns)).options(**{**CSV_OPTIONS, **options}).option("enforceSchema", "false")
            .csv(paths))


def write_raw_day(df: DataFrame, raw_root: str, entity: str, load_date: str) -> None:
    """Write one entity's load into ``raw/<entity>/load_date=<day>/``, values unchanged.

    A load with rows replaces only its own day (dynamic partition overwrite,
    committed at the end of the job).  A load without rows leaves a header-only
    file so the day reads as empty.
    """
    day = validate_load_date(load_date)
    if df.isEmpty():
        (df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS)
         .csv(f"{raw_root}/{entity}/load_date={day}"))
        return
    write_raw_days(df.withColumn("load_date", F.lit(day)), raw_root, entity, [day])


#: The folder level, below a load day, that keeps apart what several branches sent for that day.
BRANCH_LEVEL = "inbox_branch"


def write_raw_days(df: DataFrame, raw_root: str, entity: str, days: Sequence[str],
                   branch: str | None = None, compression: str = "none") -> dict[str, bool]:
    """Write rows carrying ``load_date`` into their raw days; days without rows get a header-only file.

    With ``branch`` only that branch's part of each day is replaced.

    Returns, per day, whether it had rows.  Only the set of days seen is
    observed during the write, never a per-day counter per row.
    """
    obs = Observation(f"landed_{entity}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set("load_date").alias("days"))
    if branch is not None:
        observed = observed.withColumn(BRANCH_LEVEL, F.lit(branch))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date", *([BRANCH_LEVEL] if branch is not None else []))
     .options(**CSV_OPTIONS, maxRecordsPerFile=RAW_FILE_ROWS, compression=compression)
     .csv(f"{raw_root}/{entity}"))
    seen = set(obs.get["days"] or [])
    for d in days:
        if d not in seen:
            (df.where(F.lit(False)).drop("load_date").coalesce(1).write.mode("overwrite")
             .options(**CSV_OPTIONS, compression=compression).csv(f"{raw_root}/{entity}/load_date={d}"
                                         + (f"/{BRANCH_LEVEL}={branch}" if branch is not None else "")))
    return {d: d in seen for d in days}


def _file_uri(path: Column) -> Column:
    """File URIs in one form: ``file:///x`` and ``file:/x`` are the same file."""
    return F.regexp_replace(path, r"^file:/+", "file:/")


def _with_load_day(rows: DataFrame, items: list[dict]) -> DataFrame:
    """Tag each row with the load day of the file it came from; an unplanned file fails the job."""
    spark = rows.sparkSession
    if len({it["load_date"] for it in items}) == 1:
        return rows.withColumn("load_date", F.lit(items[0]["load_date"]))
    # Spelled by the same code as the path that Spark reports for a row.
    uris = [(spark._jvm.org.apache.hadoop.fs.Path(it["path"]).toUri().toString(), it["load_date"]) for it in items]
    days = spark.createDataFrame(uris, "_file string, _day string").withColumn("_file", _file_uri(F.col("_file")))
    read = rows.select("*", _file_uri(F.col("_metadata.file_path")).alias("_from"))
    missing = F.raise_error(F.concat(F.lit("file is not in the landing plan: "), F.col("_from")))
    # One short row per landed file.
    return read.join(F.broadcast(days), F.col("_from") == F.col("_file"), "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], F.coalesce("_day", missing.cast("string")).alias("load_date"))


def land_entity_files(spark: SparkSession, items: list[dict], raw_root: str, entity: str) -> None:
    """Land planned files of one entity (items from :func:`plan_landing`) with one job per header."""
    _land_entity(spark, items, raw_root, entity)


def _land_entity(spark: SparkSession, items: list[dict], raw_root: str, entity: str, branch: str | None = None,
                 options: Mapping[str, str] = {}, compression: str = "none") -> None:
    columns = read_export_csv(spark, items[0]["path"]).columns
    rows = _with_load_day(read_checked_csv(spark, [it["path"] for it in items], columns, options), items)
    try:
        write_raw_days(rows, raw_root, entity, [it["load_date"] for it in items], branch, compression)
    except Exception as exc:
        if not is_header_mismatch(exc):
            raise
        # Exports with different headers: land each group of equal headers with one job.
        groups: dict[tuple, list[dict]] = {}
        for it in items:
            groups.setdefault(tuple(read_export_csv(spark, it["path"]).columns), []).append(it)
        for header, members in groups.items():
            part = _with_load_day(read_checked_csv(spark, [it["path"] for it in members], list(header), options), members)
            write_raw_days(part, raw_root, entity, [it["load_date"] for it in members], branch, compression)


def land_exports_many(spark: SparkSession, inboxes: Mapping[str, str], raw_root: str,
                      keywords: Iterable[str] = ENTITY_KEYWORDS, branch: str | None = None,
                      options: Mapping[str, str] = {}, compression: str = "none") -> list[dict]:
    """Land the accepted exports of several inboxes (``{load_date: inbox_dir}``).

    Where several branches send exports for the same days, name the ``branch``
    whose inboxes these are.  Each branch then has its own part of a load day,
    and landing one again leaves the others' rows alone.  An entity is landed
    either always or never with branches.

    All files of one entity are read and written by one Spark job: their
    headers are checked against the first file's, and if any differs, the
    files are grouped by header and each group is landed by its own job, so
    values keep their column names.  Entities are landed side by side.

    A row with too few fields is filled up with nulls and surplus fields are
    dropped; with ``options=STRICT`` such a row fails the landing, and the days
    keep what they held.

    ``compression`` is a codec of Spark's CSV writer for the raw files, such as
    ``gzip``; all jobs read these as they read plain ones.
    """
    plan = plan_landing(spark, inboxes, keywords)
    by_entity: dict[str, list[dict]] = {}
    for item in plan:
        by_entity.setdefault(item["entity"], []).append(item)
    if branch is not None and not re.fullmatch(r"[\w-]+", branch):
        raise ValueError(f"a branch is named by letters, digits, _ and -, not {branch!r}")
    in_parallel({e: (lambda e=e, items=items: _land_entity(spark, items, raw_root, e, branch, options, compression))
                 for e, items in by_entity.items()})
    return plan


def land_exports(spark: SparkSession, inbox_dir: str, load_date: str, raw_root: str,
                 keywords: Iterable[str] = ENTITY_KEYWORDS, branch: str | None = None,
                 options: Mapping[str, str] = {}) -> list[dict]:
    """Land every accepted export of one inbox under ``raw/<entity>/load_date=<day>/``.

    Values are copied unchanged (the file's own column order is kept).  Files
    that are not accepted exports stay in the inbox.  Two accepted files
    mapping to one entity raise before anything is written.  Landing a day
    again replaces that day only.  Returns the manifest of landed files.
    """
    return land_exports_many(spark, {validate_load_date(load_date): inbox_dir}, raw_root, keywords, branch, options)


# Reference SQL over the ``export_files`` listing.
_ROUTE = """SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS inbox,
       string_split(path, '/')[-1] AS file_name,
       split_part(string_split(path, '/')[-1], '.', 1) AS entity,
       (suffix(string_split(path, '/')[-1], '.csv')
        AND (lower(string_split(path, '/')[-1]) LIKE '%clientes%'
             OR lower(string_split(path, '/')[-1]) LIKE '%proveedores%'
             OR lower(string_split(path, '/')[-1]) LIKE '%transacciones%')) AS accepted
FROM export_files WHERE len(string_split(path, '/')) = 4"""
ROUTE_EXPORTS_SQL = _ROUTE
LANDING_CONFLICTS_SQL = f"""WITH r AS ({_ROUTE})
SELECT inbox, entity, CAST(count(*) AS INTEGER) AS files, list_sort(list(file_name)) AS file_names
FROM r WHERE accepted GROUP BY inbox, entity HAVING count(*) >= 2"""
LATE_EXPORTS_SQL = """WITH f AS (
SELECT path, split_part(path, '/', 3) AS load_day, modified_at,
       CAST(date_diff('day', CAST(split_part(path, '/', 3) AS DATE),
                      CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS days_late
FROM export_files)
SELECT * FROM f WHERE days_late >= 1"""
INBOX_DAY_SUMMARY_SQL = f"""WITH r AS ({_ROUTE}), g AS (
SELECT inbox, CAST(count(*) AS INTEGER) AS files, CAST(count(*) FILTER (WHERE accepted) AS INTEGER) AS accepted,
       bool_or(accepted AND entity = 'clientes') AS has_clientes,
       bool_or(accepted AND entity = 'proveedores') AS has_proveedores,
       bool_or(accepted AND entity = 'transacciones') AS has_transacciones
FROM r GROUP BY inbox)
SELECT inbox, split_part(inbox, '/', 3) AS load_day, files, accepted, has_clientes, has_proveedores, has_transacciones,
       CAST((NOT has_clientes)::INT + (NOT has_proveedores)::INT + (NOT has_transacciones)::INT AS INTEGER) AS missing
FROM g"""
