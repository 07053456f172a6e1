"""assaylab: response prediction from expression assays, built on Spark DataFrames.

The package turns raw assay deliveries (long measurement rows, sample metadata,
late label updates, probe catalogue and curated panels) into a prepared cohort,
screens and selects probes, reduces them with principal components, fits and
cross-validates classifiers, and scores new samples in batch or as a stream.

Everything is a function from DataFrames to DataFrames; fitted state (scaling
statistics, dictionaries, loadings, models) is written as tables or MLlib models.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
