"""CSV exports for business users: the action list and the loss summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from holdfast.sources.csv_files import export_report
from holdfast.warehouse.views import loss_sort_order


def export_action_list(action_list: DataFrame, root: str) -> str:
    """Export the action list with its sub-scores under ``root`` and return the file path."""
    sort_order = [asc("global_priority_rank")]
    return export_report(action_list, sort_order, f"{root}/exports", "action_list")


def export_loss_summary(summary: DataFrame, root: str) -> str:
    """Export the loss summary under ``root`` and return the file path."""
    return export_report(summary, loss_sort_order(), f"{root}/exports", "loss_summary")
