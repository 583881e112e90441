"""Test stub for the remote service, with synthetic stations and responses."""

import json
import time
from dataclasses import dataclass
from pathlib import Path

from gaugeflow.session import register_pickle_by_value
from tests.helpers import (
    make_month_record,
    make_station_record,
    make_xml_tags,
    make_telemetry_payload,
)

register_pickle_by_value(__name__)

STATION_COORDINATES = {"Latitude": "-22.5", "Longitude": "-43.5"}
REPLIES = {
    "HidroInventario": "".join(
        make_station_record(Codigo=code, **STATION_COORDINATES)
        for code in ("A", "down")
    ),
    "ListaEstacoesTelemetricas": make_station_record(
        CodEstacao="T", **STATION_COORDINATES
    ),
    "HidroSerieHistorica": make_month_record(
        DataHora="{dataInicio}", Chuva01="1,5", Chuva20="2"
    ),
    "DadosHidrometeorologicos": make_telemetry_payload(
        make_xml_tags(DataHora="{dataFim}", Chuva="4")
    ),
}


@dataclass(frozen=True)
class StubService:
    """Log each call to a file and return a canned response; station ``down`` always times out."""

    journal: Path

    def __call__(self, method, parameters):
        with self.journal.open("a") as log_file:
            log_file.write(
                json.dumps({"method": method, "time": time.time(), **parameters}) + "\n"
            )
        if parameters.get("codEstacao") == "down":
            raise TimeoutError("no answer")
        return REPLIES[method].format(**parameters)

    def calls(self):
        lines = self.journal.read_text().splitlines() if self.journal.exists() else []
        return [json.loads(line) for line in lines]

    def stations_asked(self):
        return sorted(
            call["codEstacao"] for call in self.calls() if "codEstacao" in call
        )
