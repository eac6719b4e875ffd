-- The names of the 85 position means, in order, as one list.
SELECT flatten(
    [
        ['offense_' || metric || '_' || code FOR code IN ['ot', 'c', 'te', 't', 'g', 'fb', 'rb', 'hb', 'og']]
        FOR metric IN ['bmi', 'x_rel', 'y_std', 'speed', 'accel']
    ] || [
        ['defense_' || metric || '_' || code FOR code IN ['nt', 'mlb', 'olb', 'dl', 'lb', 'de', 'ilb', 'dt']]
        FOR metric IN ['bmi', 'x_rel', 'y_std', 'speed', 'accel']
    ]
) AS names
