"""Clustering run configuration: number of clusters, scaling and feature selection."""

from dataclasses import dataclass

from cellarscope.functions.grades import BAND_SCHEMES
from cellarscope.operators.scaling import RobustScaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES

# k clusters are compared with k grade bands, so there must be a band scheme for k.
SUPPORTED_K = BAND_SCHEMES
UNSUPPORTED_K_MESSAGE = f"k must be from {SUPPORTED_K[0]} to {SUPPORTED_K[-1]}"


@dataclass(frozen=True)
class Preset:
    """Configuration for a clustering run.

    Attributes:
        k: The number of clusters, from 2 to 7.
        scale_data: Cluster robust-scaled features instead of raw ones.
        select_features: Use the seven selected measurements instead of all eleven.
    """

    k: int = 2
    scale_data: bool = False
    select_features: bool = True

    def __post_init__(self):
        if self.k not in SUPPORTED_K:
            raise ValueError(f"{UNSUPPORTED_K_MESSAGE}, not {self.k}")

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns used for clustering."""
        return SELECTED_FEATURES if self.select_features else MEASUREMENTS

    def spec(self, scaler: RobustScaler | None = None) -> KMeansSpec:
        """Build the k-means spec for this preset, using ``scaler`` only if ``scale_data`` is set."""
        return KMeansSpec(self.k, scaler=scaler if self.scale_data else None)
