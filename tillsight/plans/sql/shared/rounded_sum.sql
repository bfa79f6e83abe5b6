round(sum(micros) / 1e4) / 100
