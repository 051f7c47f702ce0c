"""Portfolio filings (N-PORT XML) into typed holdings, fund records and rejects.

A filing can be very large (hundreds of thousands of positions, 100 MB and
more of XML), so it is never parsed as one tree.  Each position element is
cut out of the text in document order (``regexp_extract_all``), exploded
into its own row and parsed on its own with Spark's built-in ``from_xml``;
the rest of the document (header, fund totals) is parsed separately after
the positions are removed.  Memory per task is therefore bound by the raw
text, not by a parsed tree of the whole filing, and every step stays in the
JVM.  Parsing takes most of the time, so the positions of a large filing are
dealt out to many tasks in blocks; small filings are parsed where they are
read, and their text is never shuffled.  Every leaf is read as text (so a CUSIP such as ``037833100`` stays
text), and repeated elements are arrays whose first element is taken, as a
document-order reader would.  Comments and processing instructions are
removed first.  The first ISIN and other id of a position may stand at any
depth, so their tags are cut out of its text and parsed on their own.

A filing is accepted only as a whole: its file name must follow the
landing pattern, the XML must be complete (root opened and closed, header
and every position well formed), it must hold positions, and every
position needs a numeric balance, value and weight.  Otherwise it is
quarantined with the first failing reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.functions.columns import NUMBER_TEXT, number_or_null, strip

# nport_{cik}_{series}_{accession with underscores}.xml
FILE_NAME = r"^nport_([0-9]{1,10})_(S[0-9]{9})_([0-9]{10})_([0-9]{2})_([0-9]{6})\.xml\z"

POSITION_LEAVES = {
    "name": "name", "lei": "lei", "title": "title", "cusip": "cusip",
    "balance": "balance", "units": "units", "currency": "curCd", "value_usd": "valUSD",
    "percent_value": "pctVal", "payoff_profile": "payoffProfile", "asset_category": "assetCat",
    "issuer_category": "issuerCat", "investment_country": "invCountry",
    "is_restricted_security": "isRestrictedSec", "fair_value_level": "fairValLevel",
}
GEN_INFO = {
    "fund_name": "seriesName", "reg_name": "regName", "series_id": "seriesId", "reg_cik": "regCik",
    "reg_lei": "regLei", "series_lei": "seriesLei", "report_period_end": "repPdEnd",
    "report_period_date": "repPdDate", "is_final_filing": "isFinalFiling",
}
FUND_INFO = {"total_assets": "totAssets", "total_liabilities": "totLiabs", "net_assets": "netAssets"}

HOLDING_COLUMNS = [
    "source_file", "cik", "series_id", "accession_number", "holding_pos", "name", "lei", "title",
    "cusip", "isin", "other_id", "other_id_desc", "balance", "units", "currency", "value_usd",
    "percent_value", "payoff_profile", "asset_category", "issuer_category", "investment_country",
    "is_restricted_security", "fair_value_level", "is_cash_collateral", "is_non_cash_collateral",
    "is_loan_by_fund", "loan_value", "report_period_date",
]


DOUBLE_COLUMNS = ("balance", "value_usd", "percent_value", "loan_value")
HOLDINGS_DDL = ", ".join(
    f"{c} {'double' if c in DOUBLE_COLUMNS else 'long' if c == 'holding_pos' else 'string'}"
    for c in HOLDING_COLUMNS)


def _leaves(names) -> str:
    return ",".join(f"{n}:array<string>" for n in names)


def _position_fields() -> str:
    lending = ("array<struct<isCashCollateral:array<string>,isNonCashCollateral:array<string>,"
               "loanByFundCondition:array<struct<_isLoanByFund:string,_loanVal:string>>>>")
    return f"{_leaves(POSITION_LEAVES.values())},securityLending:{lending}"


def _skeleton_schema() -> str:
    gen = f"array<struct<{_leaves(GEN_INFO.values())}>>"
    fund = f"array<struct<{_leaves(FUND_INFO.values())}>>"
    header = ("array<struct<submissionType:array<string>,isConfidential:array<string>,"
              "filerInfo:array<struct<seriesClassInfo:array<struct<classId:array<string>>>>>>>")
    return f"struct<headerData:{header},formData:array<struct<genInfo:{gen},fundInfo:{fund}>>,_corrupt:string>"


# A document without its positions, and one position element on its own.
XML_SCHEMA = _skeleton_schema()
POSITION_SCHEMA = f"struct<{_position_fields()},_corrupt:string>"
# One position element, from its opening to its closing tag, or without content.
POSITION_ELEMENT = r"(?s)<invstOrSec(?:\s[^>]*?)?(?:/>|>.*?</invstOrSec\s*>)"
# A byte-order mark, comment or processing instruction; a CDATA section is matched first and kept as $1.
NOT_CONTENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|^\x{FEFF}|<!--.*?-->|<\?.*?\?>"
XML_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}
# Filings with more characters than this are parsed by several tasks, in blocks of so many positions.
SPREAD_FROM = 8_000_000
BLOCK_POSITIONS = 500
ID_SCHEMA = "struct<isin:struct<_value:string>,other:struct<_value:string,_otherDesc:string>>"


def _first_text(arr: Column) -> Column:
    """Stripped text of the first element, '' when absent."""
    return F.coalesce(strip(F.get(arr, 0)), F.lit(""))


def _first_ids(fragment: Column) -> Column:
    """The attributes of the first ``isin`` and the first ``other`` element in a position's text."""
    def first_tag(name: str) -> Column:
        tag = F.regexp_extract(fragment, f"""<{name}(?=[\\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""", 0)
        return F.regexp_replace(tag, r"/?>\z", "/>")

    tags = F.concat(F.lit("<ids>"), first_tag("isin"), first_tag("other"), F.lit("</ids>"))
    return F.from_xml(tags, ID_SCHEMA, {"ignoreSurroundingSpaces": "false"})


def read_landed_files(spark, path: str, pattern: str = "nport_*.xml") -> DataFrame:
    """Landed XML files below ``path`` as (``source_file``, ``xml``) rows, one per file.

    Each file is read whole; its name (without folders) is the source file
    that ``parse_filings`` checks and takes the CIK, series and accession
    from.  Files are split over tasks by Spark's file scan, one file per row.
    """
    return (spark.read.text(path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
            .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("xml")))


@dataclass(frozen=True)
class ParsedFilings:
    """Parsed landed documents: one frame per document, one per position.

    ``heads``: ``source_file``, ``name_ok``, ``cik`` (padded), ``series_id``,
    ``accession_number`` (from the name), ``shape_ok`` and ``doc`` (the
    header and fund sections).  ``positions``: one row per position element
    with its leaves as text and ``fragment_ok``.
    """

    heads: DataFrame
    positions: DataFrame

    @property
    def files(self) -> DataFrame:
        """``heads`` plus ``complete``: well formed throughout."""
        return _files(self.heads, self.positions)

    def stage(self, path: str) -> "ParsedFilings":
        """Write both frames below ``path`` once and continue from what was written.

        Later steps read the parsed positions instead of parsing again, and
        the lineage to the raw text is cut.
        """
        spark = self.positions.sparkSession
        self.positions.write.parquet(f"{path}/positions")
        self.heads.write.parquet(f"{path}/heads")
        return ParsedFilings(spark.read.parquet(f"{path}/heads"), spark.read.parquet(f"{path}/positions"))


def _name_fields() -> list[Column]:
    name = F.col("source_file")
    ok = name.rlike(FILE_NAME)
    return [
        ok.alias("name_ok"),
        F.when(ok, F.lpad(F.regexp_extract(name, FILE_NAME, 1), 10, "0")).alias("cik"),
        F.when(ok, F.regexp_extract(name, FILE_NAME, 2)).alias("series_id"),
        F.when(ok, F.concat_ws(
            "-", F.regexp_extract(name, FILE_NAME, 3), F.regexp_extract(name, FILE_NAME, 4),
            F.regexp_extract(name, FILE_NAME, 5))).alias("accession_number"),
    ]


def _files(heads: DataFrame, positions: DataFrame) -> DataFrame:
    """Adds ``complete``: header well formed and no position element broken."""
    broken = positions.groupBy("source_file").agg(F.count_if(~F.col("fragment_ok")).alias("_broken"))
    complete = (F.col("shape_ok") & F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
                & (F.coalesce(F.col("_broken"), F.lit(0)) == 0))
    return (heads.join(broken, "source_file", "left")
            .withColumn("complete", F.coalesce(complete, F.lit(False))).drop("_broken"))


def parse_filings(docs: DataFrame, spread_from: int = SPREAD_FROM) -> ParsedFilings:
    """Parse landed documents (``source_file``, ``xml``) into files and positions.

    The positions of filings with more than ``spread_from`` characters are
    parsed by many tasks; rows and numbering are the same.
    """
    size = F.length("xml")
    docs, small, large = (_content(d) for d in (docs, docs.where(size <= spread_from), docs.where(size > spread_from)))
    root_open = r"^\s*(<!DOCTYPE[^>]*>\s*)?<edgarSubmission[\s>]"
    xml = F.col("xml")
    heads = docs.select(
        "source_file", *_name_fields(),
        F.coalesce(xml.rlike(root_open) & xml.rlike(r"</edgarSubmission\s*>\s*\z"), F.lit(False)).alias("shape_ok"),
        F.from_xml(F.regexp_replace(xml, POSITION_ELEMENT, ""), XML_SCHEMA, XML_OPTIONS).alias("doc"),
    )
    cut = small.select(*_filing_fields(), F.posexplode(_elements()).alias("holding_pos", "fragment"))
    return ParsedFilings(heads, _positions(cut.unionByName(_spread(large))))


def _content(docs: DataFrame) -> DataFrame:
    return docs.withColumn("xml", F.regexp_replace("xml", NOT_CONTENT, "$1"))


def _elements() -> Column:
    """The text of every position element, in document order."""
    return F.regexp_extract_all(F.col("xml"), F.lit(POSITION_ELEMENT), 0)


def _filing_fields() -> list[Column]:
    return [F.col("source_file"), *_name_fields()[1:], F.coalesce(_report_date(), F.lit("")).alias("report_period_date")]


def _spread(docs: DataFrame) -> DataFrame:
    """The position elements of large filings, dealt out to as many tasks as any shuffle has.

    One task finds the borders of a filing's elements and sends them on in
    blocks that know their first number.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(*_filing_fields(), _elements().alias("found"))
    starts = F.when(F.size("found") > 0, F.sequence(F.lit(0), F.size("found") - 1, F.lit(BLOCK_POSITIONS)))
    blocks = F.transform(starts, lambda at: F.struct(at.alias("start"), F.slice("found", at + 1, BLOCK_POSITIONS).alias("elements")))
    filing = [c for c in found.columns if c != "found"]
    dealt = found.select(*filing, F.explode(blocks).alias("block")).repartition(tasks, "source_file", "block.start")
    return (dealt.select(*filing, "block.start", F.posexplode("block.elements").alias("place", "fragment"))
            .select(*filing, (F.col("start") + F.col("place")).alias("holding_pos"), "fragment"))


def _report_date() -> Column:
    """The first genInfo/repPdDate of a document, stripped ('' if none).

    Only the genInfo element, which precedes the positions, is parsed.
    """
    gen = F.regexp_extract(F.col("xml"), r"(?s)(<genInfo[\s>].*?</genInfo>)", 1)
    parsed = F.from_xml(gen, "struct<repPdDate:array<string>>", XML_OPTIONS)
    return F.when(gen != "", _first_text(parsed["repPdDate"])).otherwise(F.lit(""))


def _positions(rows: DataFrame) -> DataFrame:
    """The leaves of every position element (``fragment``) as text."""
    p = F.from_xml(F.col("fragment"), POSITION_SCHEMA, XML_OPTIONS)
    rows = rows.select("source_file", "cik", "series_id", "accession_number", "report_period_date", "holding_pos",
                       p.alias("p"), _first_ids(F.col("fragment")).alias("ids"))
    p = F.col("p")
    lending = F.get(p["securityLending"], 0)
    loan = F.get(lending["loanByFundCondition"], 0)
    cols = {out: _first_text(p[leaf]) for out, leaf in POSITION_LEAVES.items()}
    cols.update({
        "isin": F.coalesce("ids.isin._value", F.lit("")),
        "other_id": F.coalesce("ids.other._value", F.lit("")),
        "other_id_desc": F.coalesce("ids.other._otherDesc", F.lit("")),
        "is_cash_collateral": _first_text(lending["isCashCollateral"]),
        "is_non_cash_collateral": _first_text(lending["isNonCashCollateral"]),
        "is_loan_by_fund": F.coalesce(loan["_isLoanByFund"], F.lit("")),
        "loan_text": F.coalesce(loan["_loanVal"], F.lit("")),
    })
    ok = F.coalesce(p.isNotNull() & p["_corrupt"].isNull(), F.lit(False))
    return rows.select("source_file", "cik", "series_id", "accession_number", "holding_pos",
                       "report_period_date", *[v.alias(k) for k, v in cols.items()], ok.alias("fragment_ok"))


def _valid_position() -> Column:
    return (F.col("balance").rlike(NUMBER_TEXT) & F.col("value_usd").rlike(NUMBER_TEXT)
            & F.col("percent_value").rlike(NUMBER_TEXT))


def ingest(parsed: ParsedFilings) -> tuple[DataFrame, DataFrame]:
    """Split parsed documents into accepted typed holdings and rejected filings.

    Returns ``(holdings, rejects)``.  ``rejects`` has one row per refused
    file with ``reason`` and ``bad_positions``.  The per-file counts combine
    map-side, so only one partial row per file and task is shuffled.
    """
    positions = parsed.positions.withColumn("valid", _valid_position())
    per_file = positions.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_positions"), F.count_if(~F.col("valid")).alias("bad_positions"),
        F.count_if(~F.col("fragment_ok")).alias("_broken"))
    heads = parsed.heads.select("source_file", "name_ok", "shape_ok", "doc._corrupt", F.col("doc").isNotNull().alias("_doc"))
    complete = (F.col("shape_ok") & F.col("_doc") & F.col("_corrupt").isNull()
                & (F.coalesce(F.col("_broken"), F.lit(0)) == 0))
    files = heads.join(per_file, "source_file", "left").withColumn("complete", F.coalesce(complete, F.lit(False)))
    reason = (F.when(~F.col("name_ok"), F.lit("bad_file_name"))
              .when(~F.col("complete"), F.lit("malformed_xml"))
              .when(F.coalesce(F.col("n_positions"), F.lit(0)) == 0, F.lit("no_holdings"))
              .when(F.col("bad_positions") > 0, F.lit("invalid_holding")))
    outcome = files.withColumn("reason", reason)
    rejects = outcome.where(F.col("reason").isNotNull()).select(
        "source_file", "reason",
        F.when(F.col("reason") == "invalid_holding", F.col("bad_positions")).otherwise(F.lit(0)).cast("long")
        .alias("bad_positions"))
    accepted = outcome.where(F.col("reason").isNull()).select("source_file")
    typed = positions.join(accepted, "source_file", "left_semi").select(
        *[c for c in HOLDING_COLUMNS if c not in ("balance", "value_usd", "percent_value", "loan_value")],
        number_or_null("balance").alias("balance"),
        number_or_null("value_usd").alias("value_usd"),
        (number_or_null("percent_value") / 100).alias("percent_value"),
        number_or_null("loan_text").alias("loan_value"),
    ).select(*HOLDING_COLUMNS)
    return typed, rejects


def accepted_positions(parsed: ParsedFilings, rejects: DataFrame) -> DataFrame:
    """The positions of accepted filings as filed, every amount as text, in the columns of stored raw holdings."""
    rows = parsed.positions.join(rejects.select("source_file"), "source_file", "left_anti")
    return rows.withColumn("holding_pos", F.col("holding_pos").cast("long")).withColumnRenamed(
        "loan_text", "loan_value").select(*HOLDING_COLUMNS)


def fund_info(parsed: ParsedFilings) -> DataFrame:
    """One fund-level record per complete document (file name not checked)."""
    d = F.col("doc")
    form = F.get(d["formData"], 0)
    gen = F.get(form["genInfo"], 0)
    fund = F.get(form["fundInfo"], 0)
    header = F.get(d["headerData"], 0)

    def section_text(section: Column, leaf: str) -> Column:
        return F.when(section.isNotNull(), _first_text(section[leaf]))

    cols = [section_text(gen, leaf).alias(out) for out, leaf in GEN_INFO.items()]
    cols += [F.when(fund.isNotNull(), number_or_null(_first_text(fund[leaf]))).alias(out)
             for out, leaf in FUND_INFO.items()]
    series_class = F.get(F.get(header["filerInfo"], 0)["seriesClassInfo"], 0)
    cols += [
        section_text(header, "submissionType").alias("submission_type"),
        section_text(header, "isConfidential").alias("is_confidential"),
        F.when(header.isNotNull(), _first_text(series_class["classId"])).alias("class_id"),
    ]
    return parsed.files.where("complete").select("source_file", *cols)


def reconcile_net_assets(holdings: DataFrame, info: DataFrame) -> DataFrame:
    """Per accepted filing: sum of position values against filed net assets."""
    totals = holdings.groupBy("source_file").agg(
        F.max("series_id").alias("series_id"),
        F.max("report_period_date").alias("report_period_date"),
        F.sum(F.col("value_usd").cast("decimal(38,6)")).cast("double").alias("position_total"))
    joined = totals.join(info.select("source_file", "net_assets"), "source_file", "left")
    na = F.col("net_assets")
    return joined.select(
        "source_file", "series_id", "report_period_date", "position_total", "net_assets",
        (F.col("position_total") - na).alias("difference"),
        F.when(na != 0, F.col("position_total") / na).alias("ratio"),
    )
