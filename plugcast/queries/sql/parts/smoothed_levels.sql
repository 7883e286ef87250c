-- The smoothed levels after each hour, by the recurrence itself.
WITH RECURSIVE levels AS (
    SELECT
        station_name, location_name, hour_ts, earlier,
        demand AS demand_12,
        demand AS demand_24,
        demand AS demand_72,
        demand AS demand_168,
        energy AS energy_12,
        energy AS energy_24,
        energy AS energy_72
    FROM numbered_panel
    WHERE earlier = 0
    UNION ALL
    SELECT
        panel.station_name, panel.location_name, panel.hour_ts, panel.earlier,
        (1 - 2 / 13) * demand_12 + 2 / 13 * demand,
        (1 - 2 / 25) * demand_24 + 2 / 25 * demand,
        (1 - 2 / 73) * demand_72 + 2 / 73 * demand,
        (1 - 2 / 169) * demand_168 + 2 / 169 * demand,
        (1 - 2 / 13) * energy_12 + 2 / 13 * energy,
        (1 - 2 / 25) * energy_24 + 2 / 25 * energy,
        (1 - 2 / 73) * energy_72 + 2 / 73 * energy
    FROM levels
    JOIN numbered_panel AS panel
        ON panel.earlier = levels.earlier + 1
        AND panel.station_name = levels.station_name
        AND panel.location_name = levels.location_name
)
SELECT * FROM levels
