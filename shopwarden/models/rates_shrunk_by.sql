-- The result of shrunk_defective_rates for a given prior strength.
SELECT seller_id, defective, delivered, sum(defective) OVER () / sum(delivered) OVER () AS prior_mean,
       '$1'::DOUBLE AS prior_strength,
       (defective + prior_strength * prior_mean) / (delivered + prior_strength) AS shrunk_rate
FROM {{current_seller_status}}
WHERE delivered > 0 AND defective BETWEEN 0 AND delivered
