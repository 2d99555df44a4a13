"""Parameters shared by the jobs, with the defaults the reports are defined by."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # Sane band of stored price per m², inclusive on both ends.
    pm2_min: float = 10.0
    pm2_max: float = 20000.0
    # A median over fewer rows than this is flagged as unreliable.
    min_sample: int = 3
    # Neighborhoods and comparables shown per tier.
    free_neighborhoods: int = 3
    comparables: dict = field(default_factory=lambda: {"free": 3, "premium": 10})
    # A located listing farther than this from its peers' median point is a mismatch.
    mismatch_threshold_m: float = 5000.0
    # Mean Earth radius used by every haversine distance.
    earth_radius_m: float = 6371000.0
    # Map region box for extracted points: latitude, then longitude, inclusive.
    region_lat: tuple = (-26.5, -25.0)
    region_lng: tuple = (-53.8, -52.4)
    # Status written for freshly discovered links, and the run date stamped on them.
    pending_status: str = "pendente_extracao"
    run_date: _dt.date = _dt.date(2026, 12, 31)

    @property
    def max_comparables(self) -> int:
        return max(self.comparables.values())


DEFAULT_PARAMS = Params()

# Purposes: a sale report also takes sale-and-rent listings; a rental report only rentals.
PURPOSE_VALUES = {
    "venda": ("venda", "venda-e-locacao"),
    "locacao": ("locacao",),
}

# Extraction outcomes, as stored in the extraction files.
STATUS_OK = "ok"
STATUS_REMOVED = "removido"
STATUS_ERROR = "erro"
STATUS_NO_MAP = "sem_mapa"
STATUS_OUT_OF_REGION = "fora_da_regiao"
EXTRACTION_STATUSES = (STATUS_OK, STATUS_REMOVED, STATUS_ERROR, STATUS_NO_MAP, STATUS_OUT_OF_REGION)

# Precision levels of a final point.
PRECISION_OWN = "address_original"
PRECISION_CENTROID = "neighborhood_centroid"
PRECISION_NONE = "none"

# Neighborhood check results.
CHECK_YES, CHECK_NO, CHECK_NA = "SIM", "NAO", "NA"

# Valuation basis labels, as the valuation API reports them.
BASIS_NEIGHBORHOOD = "bairro"
BASIS_FALLBACK = "tipo no municipio (bairro tinha amostra pequena)"
