"""DataFrame -> DataFrame operators over pings, ledgers, weather and grid series."""
