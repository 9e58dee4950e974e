"""Generate perturbed copies of a parsed catalog, as a single batch or a monthly archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorline.functions import batches
from tremorline.operators.augment import (
    Perturbation,
    copy_into_batches,
    trace_perturbation,
)
from tremorline.operators.documents import parse_documents
from tremorline.operators.templates import fill_templates
from tremorline.plans.screening import screen_source_documents
from tremorline.runtime import checkpointed, run_concurrently
from tremorline.sources import archive
from tremorline.sources.documents import read_documents, write_document_lines
from tremorline.sources.folders import Folder


def augment_batch(
    spark: SparkSession,
    documents_path: str,
    output: str,
    quarantine: str,
    batch: int,
    perturbation: Perturbation = Perturbation(),
) -> DataFrame:
    """Write one perturbed copy of the source documents, using the event ids of ``batch``.

    Returns a lazy DataFrame tracing each source observation to its outcome in the written copy.
    """
    templates = checkpointed(screen_source_documents(spark, documents_path, quarantine))
    write_document_lines(
        fill_templates(copy_into_batches(templates, [batch], perturbation)), output
    )
    written = parse_documents(
        read_documents(spark, output), "json_text", (), ["arrival_time"]
    )
    return trace_perturbation(templates, written, batch, perturbation)


def build_monthly_archive(
    spark: SparkSession,
    documents_path: str,
    output: str,
    quarantine: str,
    first_month: int = 0,
    end_month: int = 12,
    copies: int = batches.BATCHES_PER_MONTH,
    perturbation: Perturbation = Perturbation(),
    compression: str = "none",
) -> list[int]:
    """Write ``copies`` batches for each archive month from ``first_month`` to ``end_month - 1``.

    Month 0 is January 1980. Each month is written atomically and existing months are skipped, so
    rerunning resumes an interrupted job. Returns the months added.
    """
    months = [batches.archive_month(index) for index in range(first_month, end_month)]
    batches_by_month = {
        month: batches.batches_of_month(month, copies) for month in months
    }
    Folder(spark, output).create()
    missing_months = sorted(
        set(batches_by_month).difference(archive.list_months(spark, output))
    )
    if not missing_months:
        return []
    templates = checkpointed(screen_source_documents(spark, documents_path, quarantine))

    def build_month(month: int) -> None:
        lines = fill_templates(
            copy_into_batches(templates, batches_by_month[month], perturbation)
        )
        archive.write_month(lines, output, month, compression)

    run_concurrently(
        spark, [partial(build_month, month) for month in missing_months], at_once=12
    )
    return missing_months
