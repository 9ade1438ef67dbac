SELECT siafi, ibge FROM code_pairs WHERE siafi IN (SELECT siafi FROM branches)
