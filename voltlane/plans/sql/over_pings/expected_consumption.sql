SELECT dispatch_id, load_ratio, factor AS weather_factor, expected_kwh FROM leg_energy
