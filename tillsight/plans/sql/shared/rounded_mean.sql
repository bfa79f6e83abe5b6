round(sum(micros) / count(micros) / 1e4) / 100
