"""Expected readings for a healthy stack at a given current, based on Faraday's law and the ideal gas law."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.schemas import CELL_COUNT

# Physical constants, in C/mol, J/(mol K), Pa and V.
FARADAY_CONSTANT = 96485.33212
GAS_CONSTANT = 8.31446261815324
ATMOSPHERIC_PRESSURE_PA = 101325.0
REVERSIBLE_CELL_VOLTAGE = 1.23


@dataclass(frozen=True)
class StackDesign:
    """Design parameters of a stack and its tank."""

    cells: int = CELL_COUNT
    cell_resistance_ohms: float = 0.4
    faraday_efficiency: float = 0.95
    oxygen_per_hydrogen: float = 0.495
    rated_current: float = 1.8
    rated_water_flow: float = 1.2
    captured_share: float = 0.9
    gas_kelvin: float = 298.15
    tank_cubic_metres: float = 0.05

    def cell_voltage(self, current: Column) -> Column:
        return REVERSIBLE_CELL_VOLTAGE + self.cell_resistance_ohms * current

    def stack_voltage(self, current: Column) -> Column:
        return self.cells * self.cell_voltage(current)

    def hydrogen_moles_per_second(self, current: Column) -> Column:
        return self.faraday_efficiency * self.cells * current / (2 * FARADAY_CONSTANT)

    def hydrogen_flow(self, current: Column) -> Column:
        """Return the hydrogen flow in litres per minute at atmospheric pressure."""
        cubic_metres_per_mole = GAS_CONSTANT * self.gas_kelvin / ATMOSPHERIC_PRESSURE_PA
        return self.hydrogen_moles_per_second(current) * (
            cubic_metres_per_mole * 60_000
        )

    def oxygen_flow(self, current: Column) -> Column:
        return self.oxygen_per_hydrogen * self.hydrogen_flow(current)

    def water_flow(self, current: Column) -> Column:
        return F.when(current < 0, 0.0).otherwise(
            self.rated_water_flow * current / self.rated_current
        )

    def tank_pressure_rise(self, moles: Column) -> Column:
        """Return the tank pressure increase, in bar, from storing ``moles`` of gas."""
        return moles * (
            GAS_CONSTANT * self.gas_kelvin / self.tank_cubic_metres / 100_000
        )
