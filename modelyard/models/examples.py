"""A minimal example of a user-defined model, used as the default by the scoring jobs."""

from __future__ import annotations

import pandas as pd


class SumModel:
    """Predicts ``a + b`` for each row."""

    def predict(self, pdf: pd.DataFrame) -> pd.Series:
        return pdf["a"] + pdf["b"]
