"""leadflow: lead-funnel and campaign analytics on Spark.

The package consolidates CRM contacts, classifies leads against their
back-office subscription history, assigns stable experiment arms, reports
conversion and engagement, and builds the batched write-back requests that
flow to the source systems.  Everything is a lazy DataFrame transformation;
jobs in ``leadflow.plans`` read the landed tables of a data folder and return
DataFrames, and ``leadflow.streaming`` runs the incremental variants.
"""

__all__ = ["session", "schemas"]
