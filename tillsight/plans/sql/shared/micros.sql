(total_amount::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT
