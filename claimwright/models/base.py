"""Base class for the risk estimators."""

from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.features import FEATURES, is_complete


class RiskEstimator(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base estimator for a 0/1 ``labelCol`` and numeric ``inputCols``, which default to the member features."""

    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCols=list(FEATURES))
        self._set(**params)

    def _usable_rows(self, dataset: DataFrame) -> DataFrame:
        """Filter to rows with a 0/1 label and finite values for all features."""
        return dataset.filter(
            is_complete(self.getInputCols()) & F.col(self.getLabelCol()).isin(0, 1)
        )
