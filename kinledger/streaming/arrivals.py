"""Match streaming person deliveries against existing records."""

from pyspark.sql import DataFrame

from kinledger.operators.linkage.matching import find_best_matches
from kinledger.operators.linkage.records import clean_records
from kinledger.operators.linkage.scoring import Scorer
from kinledger.operators.persons.deliveries import (
    bad_lines,
    get_valid_records,
    parse_lines,
)
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.runner import MicroBatch, run_stream

_LINE_KEY = ("file_name", "line_no")
_MATCH_SCHEMA = "file_name string, line_no bigint, unique_id bigint, match_count bigint, matched_id bigint, match_weight double"


def match_deliveries(
    lines_df: DataFrame,
    reference_df: DataFrame,
    scorer: Scorer,
    threshold: float,
    warehouse: Warehouse,
) -> DataFrame:
    """Append each valid line's best match in the cleaned ``reference_df`` to the matches table, and return that table."""
    matches_table = warehouse.table("linkage.arrival_matches", _MATCH_SCHEMA)
    quarantine_table = warehouse.table("quarantine.arriving_person_lines")

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(parse_lines(batch.rows))
        quarantine_table.append(bad_lines(parsed_df), batch.tag)
        incoming_df = clean_records(
            get_valid_records(parsed_df), scorer.settings, *_LINE_KEY
        )
        best_matches_df = find_best_matches(
            incoming_df, _LINE_KEY, reference_df, scorer, threshold
        )
        matches_table.append(
            best_matches_df.withColumnRenamed("id", "unique_id"), batch.tag
        )

    run_stream(lines_df, warehouse, "arriving_persons", process_batch)
    return matches_table.read()
