"""The who-is-in-space demo: parse JSON crew lists, falling back to a default list for failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.sources.tables import read_table

PAYLOAD_TYPE = (
    "struct<number: bigint, people: array<struct<name: string, craft: string>>>"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
HTTP_ERRORS = (400, 599)

# Fallback (name, craft) pairs for invalid payloads.
DEFAULT_CREW = [
    (f"Crew {number}", "Station A" if number <= 9 else "Station B")
    for number in range(1, 13)
]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse ``number`` and ``people``. If either is invalid, use defaults for both and set ``used_fallback``."""
    # Spark ignores trailing text after a JSON document. Parsing the body as the first of two array elements
    # makes that text a parse error. The second is a sentinel holding the body's hash, which the body cannot forge.
    body_hash = F.sha2("body", 256)
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',{"people":[{"name":"'), body_hash, F.lit('"}]}]')
    )
    documents = F.col("documents")
    number = F.get(documents, 0)["number"]
    people = F.get(documents, 0)["people"]
    is_valid = (
        ~F.col("http_status").between(*HTTP_ERRORS)
        & (F.size(documents) == 2)
        & (F.get(F.get(documents, 1)["people"], 0)["name"] == body_hash)
        & number.isNotNull()
        & F.forall(people, lambda person: person.isNotNull())
    )
    fallback_crew = (
        F.struct(F.lit(name).alias("name"), F.lit(craft).alias("craft"))
        for name, craft in DEFAULT_CREW
    )
    return payloads.withColumn(
        "documents", F.from_json(wrapped, f"array<{PAYLOAD_TYPE}>", STRICT_JSON)
    ).select(
        *payloads.columns,
        F.when(is_valid, number).otherwise(len(DEFAULT_CREW)).alias("number"),
        F.when(is_valid, people).otherwise(F.array(*fallback_crew)).alias("people"),
        (~is_valid.eqNullSafe(True)).alias("used_fallback"),
    )


def crew_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's reported headcount and the number of people it lists."""
    return parse_payloads(read_table(spark, data_dir, "crew_payloads")).select(
        "payload_id",
        "fetched_at",
        F.col("number").alias("number_of_people"),
        F.size("people").alias("people_listed"),
        "used_fallback",
    )


def crew_greetings(
    spark: SparkSession, data_dir: str, greeting: str = "Hello! :)"
) -> DataFrame:
    """Build a greeting for each person in each payload. The message is null if the name or craft is null."""
    # With a non-outer explode, Spark would add a filter for empty arrays that parses each body again.
    people = (
        parse_payloads(read_table(spark, data_dir, "crew_payloads"))
        .select(
            "payload_id",
            "used_fallback",
            F.posexplode_outer("people").alias("place", "person"),
        )
        .filter(present("place"))
    )
    message = F.concat(
        "person.name",
        F.lit(" is currently in space flying on the "),
        "person.craft",
        F.lit(f"! {greeting}"),
    )
    return people.select(
        "payload_id",
        (F.col("place") + 1).alias("position"),
        "person.*",
        message.alias("message"),
        "used_fallback",
    )
