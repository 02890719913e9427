-- uses: clean_modelling_table
-- Categorical modelling columns as text, with NULL given the level 'missing'.
SELECT client_id,
       coalesce(CAST(own_industry AS VARCHAR), 'missing') AS own_industry,
       coalesce(CAST(vendor_industry AS VARCHAR), 'missing') AS vendor_industry,
       coalesce(CAST(sector AS VARCHAR), 'missing') AS sector,
       coalesce(CAST(territory AS VARCHAR), 'missing') AS territory,
       coalesce(CAST(lead_source AS VARCHAR), 'missing') AS lead_source,
       coalesce(CAST(partners AS VARCHAR), 'missing') AS partners,
       coalesce(CAST(uses_ecommerce AS VARCHAR), 'missing') AS uses_ecommerce,
       coalesce(CAST(has_other_partners AS VARCHAR), 'missing') AS has_other_partners
FROM clean_modelling_table
