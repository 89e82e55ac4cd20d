-- Issues over the column `delivered`, half-up to six places in whole numbers; null without deliveries.
sign($1) * sign(delivered) * ((abs($1)::HUGEINT * 2000000 + abs(delivered)) // (2 * abs(nullif(delivered, 0)))) / 1e6
